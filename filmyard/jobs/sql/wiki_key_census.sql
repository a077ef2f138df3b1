-- uses: page_entries
SELECT
    field,
    count(*) AS n_records,
    count(*) FILTER (kind = 'string') AS n_string,
    count(*) FILTER (kind = 'list') AS n_list,
    count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'other') AS n_other,
    min(rec_no) AS first_rec_no
FROM page_entries
GROUP BY field
