-- uses: standard_entries
WITH found AS (
    SELECT rec_no, text, regexp_extract(
        regexp_replace(text, '[\s\v\x85\p{Z}]', ' ', 'g'),
        '(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m',
        ['hours', 'extra', 'plain']
    ) AS parts
    FROM standard_entries
    WHERE field = 'Running time' AND text IS NOT NULL
)
SELECT
    rec_no, text AS time_text,
    CASE
        WHEN parts.plain <> '' THEN try_cast(parts.plain AS DOUBLE)
        WHEN parts.hours <> ''
            THEN try_cast(parts.hours AS DOUBLE) * 60 + coalesce(try_cast(parts.extra AS DOUBLE), 0)
        WHEN text IS NOT NULL THEN 0
    END AS running_time
FROM wiki_records LEFT JOIN found USING (rec_no)
