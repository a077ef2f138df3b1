-- uses: upsert_latest_ratings
SELECT
    movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
    median(rating) AS median_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM upsert_latest_ratings
GROUP BY movie_id
