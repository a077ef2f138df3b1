-- uses: reconcile_movies
WITH figures AS (
    SELECT runtime, budget, revenue, popularity, vote_average, vote_count::DOUBLE AS vote_count
    FROM reconcile_movies
), cells AS (
    UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT
    column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM figures)
    ON COLUMNS(*) INTO NAME column_name VALUE n_cells
)
LEFT JOIN (FROM cells WHERE isfinite(value)) USING (column_name)
GROUP BY column_name
