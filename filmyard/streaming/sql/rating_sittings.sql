-- Each user's runs of valid ratings without a pause of more than half an hour.
-- uses: valid_ratings
WITH marked AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800 AS opens
    FROM valid_ratings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM marked
)
SELECT
    user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at,
    count(*) AS n_ratings, avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, sitting
