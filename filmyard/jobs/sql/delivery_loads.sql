-- The rows that each delivery, run on its own, appends to the two tables.
-- uses: dated_film_pages, typed_catalogue
WITH first_pages AS (
    FROM dated_film_pages
    QUALIFY row_number() OVER (PARTITION BY delivery, imdb_id ORDER BY rec_no) = 1
), loaded AS (
    SELECT delivery, 'movies' AS target, 1 AS n
    FROM first_pages w JOIN typed_catalogue c USING (delivery, imdb_id)
    WHERE adult = 'False'
        AND (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
    UNION ALL SELECT delivery, 'ratings', 1 FROM ratings
    UNION ALL SELECT delivery, unnest(['movies', 'ratings']), 0 FROM (
        SELECT delivery FROM wiki_records
        UNION SELECT delivery FROM film_catalogue
        UNION SELECT delivery FROM ratings
    )
)
SELECT
    delivery, target, sum(n)::BIGINT AS rows_loaded,
    (sum(sum(n)) OVER (PARTITION BY target ORDER BY delivery))::BIGINT AS rows_total, 'ok' AS status
FROM loaded
GROUP BY delivery, target
