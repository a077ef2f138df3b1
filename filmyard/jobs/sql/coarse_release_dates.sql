-- uses: standard_entries
WITH texts AS (
    SELECT
        rec_no, text,
        '(January|February|March|April|May|June|July|August|September|October|November|December)'
            AS month
    FROM standard_entries
    WHERE field = 'Release date'
)
SELECT
    regexp_replace(regexp_replace(text, month, 'Month', 'g'), '\d', '9', 'g') AS shape,
    count(*) AS n_records, arg_min(text, rec_no) AS first_text
FROM texts
WHERE NOT regexp_matches(
    text, month || replace('\s[123]\d,\s\d{4}|\d{4}.[01]\d.[123]\d', '\s', '[\s\v\x85\p{Z}]')
)
GROUP BY shape
