-- uses: checked_cells, typed_catalogue
WITH first_bad AS (
    SELECT delivery, row_no AS bad_row_no, column_name AS bad_column, cell AS bad_value
    FROM checked_cells
    WHERE bad
    QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY row_no, place) = 1
), sizes AS (
    SELECT delivery, count(*) AS n_rows, max(budget) AS budget
    FROM typed_catalogue
    WHERE adult = 'False'
    GROUP BY delivery
)
SELECT
    delivery, if(bad_row_no IS NULL, 'ok', 'failed') AS status, n_rows,
    if(status = 'ok', n_rows, 0) AS rows_written, if(status = 'ok', budget, NULL) AS max_budget,
    bad_row_no, bad_column, bad_value
FROM sizes LEFT JOIN first_bad USING (delivery)
