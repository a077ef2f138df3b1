-- uses: catalogue_cells
SELECT
    row_no, delivery, adult, imdb_id, budget, release_date, title,
    (count(*) - count(cell))::INT AS n_null_cells
FROM film_catalogue JOIN catalogue_cells USING (row_no)
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
GROUP BY ALL
