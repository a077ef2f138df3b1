-- uses: page_entries
SELECT
    rec_no, field, kind, CASE WHEN kind = 'list' THEN len(items)::INT END AS n_elements,
    text AS flat_text
FROM page_entries
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time')
    AND kind IN ('list', 'other')
