-- Brute force, for small tables only: every pair of users that share a film is counted.
-- uses: viewings
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM viewings QUALIFY size >= 10
)
SELECT
    a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
