-- uses: catalogue_cells
WITH cells AS (
    SELECT
        id, field, count(*) AS n_rows, min(delivery) AS first_delivery,
        max(delivery) AS last_delivery, count(DISTINCT [cell]) AS n_values
    FROM film_catalogue JOIN catalogue_cells USING (row_no)
    WHERE adult = 'False' AND id IS NOT NULL
    GROUP BY id, field
)
SELECT
    id, n_rows, first_delivery, last_delivery,
    coalesce(list(field ORDER BY field) FILTER (n_values > 1), []) AS revised
FROM cells
WHERE n_rows > 1
GROUP BY ALL
