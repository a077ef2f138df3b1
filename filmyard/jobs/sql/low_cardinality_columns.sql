-- uses: reconcile_movies
WITH movies AS (
    SELECT
        movie.* EXCLUDE (row_no) REPLACE (
            round(movie.runtime, 3) AS runtime,
            round(movie.budget, 3) AS budget,
            round(movie.revenue, 3) AS revenue
        ),
        video IS NOT DISTINCT FROM 'True' AS video
    FROM reconcile_movies movie JOIN film_catalogue USING (row_no)
), counts AS (
    UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM movies)
    ON COLUMNS(*) INTO NAME column_name VALUE n_values
)
SELECT *, n_values = 1 AS is_constant, n_values = 2 AS is_two_valued FROM counts
