-- uses: catalogue_cells, clean_catalogue_cells
SELECT
    field AS column_name, raw.cell AS raw_text, count(*) AS n_rows, min(delivery) AS first_delivery
FROM catalogue_cells raw
JOIN clean_catalogue_cells typed USING (row_no, field)
JOIN film_catalogue USING (row_no)
WHERE raw.cell IS NOT NULL AND typed.cell IS NULL
GROUP BY ALL
