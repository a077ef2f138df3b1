-- uses: distinct_films
SELECT
    year(release_date)::INT AS release_year, count(*) AS n_films,
    count(*) FILTER (has_money) AS n_with_money,
    sum(budget) FILTER (has_money) AS total_budget,
    sum(revenue) FILTER (has_money) AS total_revenue,
    count(*) FILTER (has_money AND revenue - budget > 0.5) AS n_profitable,
    median(revenue / budget) FILTER (has_money) AS median_return
FROM (SELECT *, budget > 0 AND revenue > 0 AS has_money FROM distinct_films)
WHERE release_date IS NOT NULL
GROUP BY ALL
