-- uses: page_entries
SELECT
    rec_no,
    (SELECT count(DISTINCT field) FROM page_entries)::INT AS n_columns,
    coalesce(list(field ORDER BY field) FILTER (kind <> 'null'), []) AS filled_keys,
    coalesce(list(field ORDER BY field) FILTER (kind = 'list'), []) AS list_keys
FROM wiki_records LEFT JOIN page_entries USING (rec_no)
GROUP BY rec_no
