-- DuckDB has no lookahead, so a tab marks the one white space before 'million' or 'billion'.
-- uses: page_entries
WITH texts AS (
    SELECT
        rec_no, field, text,
        field = 'Running time' AS is_time,
        if(is_time, text, regexp_replace(text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g')) AS bound,
        regexp_replace(bound, '[\s\v\x85\p{Z}]', ' ', 'g') AS spaced,
        regexp_replace(spaced, ' ([mb]illion)', chr(9) || '\1', 'gi') AS marked
    FROM page_entries
    WHERE field IN ('Box office', 'Budget', 'Running time')
)
SELECT field, text AS raw_text, count(*) AS n_records, min(rec_no) AS first_rec_no
FROM texts
WHERE NOT if(
    is_time,
    regexp_matches(marked, '(?i)^\d*\s*m'),
    regexp_matches(marked, '(?i)\$\s*\d+\.?\d*\s*[mb]illi?on|\$\s*\d{1,3}(?:[,.]\d{3})+(?:[^\t]|$)')
)
GROUP BY ALL
