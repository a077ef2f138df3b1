-- Every box office and budget text with its value in dollars. DuckDB has no lookahead, so all
-- white space becomes a plain space, and the one before 'million' or 'billion' becomes a tab.
-- uses: page_entries
WITH texts AS (
    SELECT
        rec_no, delivery, field, text,
        regexp_replace(text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS bound,
        regexp_replace(bound, '[\s\v\x85\p{Z}]', ' ', 'g') AS spaced,
        if(field = 'Budget', regexp_replace(spaced, '\[\d+\] *', '', 'g'), spaced) AS uncited,
        regexp_extract(
            regexp_replace(uncited, ' ([mb]illion)', chr(9) || '\1', 'gi'),
            '(?i)\$\s*(\d+\.?\d*)\s*([mb])illi?on|\$\s*(\d{1,3}(?:[,.]\d{3})+)(?:[^\t]|$)',
            ['number', 'scale', 'grouped']
        ) AS found
    FROM page_entries
    WHERE field IN ('Box office', 'Budget') AND text IS NOT NULL
)
SELECT
    rec_no, delivery, field, text,
    CASE lower(found.scale)
        WHEN 'm' THEN try_cast(found.number AS DOUBLE) * 1e6
        WHEN 'b' THEN try_cast(found.number AS DOUBLE) * 1e9
        ELSE try_cast(replace(found.grouped, ',', '') AS DOUBLE)
    END AS dollars
FROM texts
