-- uses: checked_cells
SELECT
    delivery, column_name, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad,
    min(row_no) FILTER (bad) AS first_bad_row_no, if(n_bad = 0, tried, 'string') AS result_type
FROM checked_cells
GROUP BY delivery, column_name, tried
