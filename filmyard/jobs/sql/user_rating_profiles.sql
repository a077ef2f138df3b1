-- uses: upsert_latest_ratings
WITH compared AS (
    SELECT *, (sum(rating) OVER film - rating) / nullif(count(*) OVER film - 1, 0) AS crowd
    FROM upsert_latest_ratings
    WINDOW film AS (PARTITION BY movie_id)
)
SELECT
    user_id, count(*) AS n_films, avg(rating) AS mean_rating,
    count(DISTINCT rated_at // 86400) AS n_days,
    count(crowd) AS n_compared, avg(crowd) AS crowd_mean,
    count(*) FILTER (rating > crowd) AS n_above_crowd
FROM compared
GROUP BY user_id
