SELECT
    count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min_rating,
    quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
    quantile_cont(rating, 0.75) AS q3, max(rating) AS max_rating
FROM ratings
WHERE isfinite(rating)
