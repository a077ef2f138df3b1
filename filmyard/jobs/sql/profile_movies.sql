-- uses: reconcile_movies
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM reconcile_movies)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_no))))
), fields AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_no))) FROM reconcile_movies)
    ON COLUMNS(*) INTO NAME field VALUE n_filled
)
SELECT
    field, count(row_no) AS n_rows, n_rows - n_filled AS n_null, n_filled,
    count(*) FILTER (cell = '') AS n_empty
FROM fields LEFT JOIN cells USING (field)
GROUP BY field, n_filled
