-- DuckDB has no lookahead, so a tab marks the one white space before 'million' or 'billion'.
-- uses: page_entries
WITH patterns(fields, pattern_name, pattern) AS (VALUES
    (['Box office', 'Budget'], 'scaled', '\$\s*\d+\.?\d*\s*[mb]illi?on'),
    (['Box office', 'Budget'], 'grouped', '\$\s*\d{1,3}(?:[,.]\d{3})+(?:[^\t]|$)'),
    (['Running time'], 'exact_minutes', '^\d*\s*minutes$'),
    (['Running time'], 'leading_minutes', '^\d*\s*m'),
    (['Running time'], 'any_minutes', '\d*\s*m')
), texts AS (
    SELECT field, regexp_replace(
        regexp_replace(text, '[\s\v\x85\p{Z}]', ' ', 'g'), ' ([mb]illion)', chr(9) || '\1', 'gi'
    ) AS text
    FROM page_entries
)
SELECT
    field, pattern_name, count(text) AS n_texts,
    count(*) FILTER (regexp_matches(text, '(?i)' || pattern)) AS n_matched,
    n_matched / nullif(n_texts, 0) AS share
FROM (SELECT unnest(fields) AS field, * FROM patterns) LEFT JOIN texts USING (field)
GROUP BY field, pattern_name
