-- uses: clean_catalogue, clean_catalogue_cells
SELECT field, count(*) AS n_rows, count(*) - count(cell) AS n_null
FROM clean_catalogue_cells
GROUP BY field
HAVING 10 * n_null < 9 * n_rows
UNION
SELECT 'row_no', count(*), 0 FROM clean_catalogue
