-- Brute force, for small tables only: every pair of films that share a user is counted.
-- uses: viewings
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM viewings
), pairs AS (
    SELECT
        a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 5
)
SELECT movie_id, (row_number() OVER closest)::INT AS place, other_movie_id, n_common, similarity
FROM pairs
WINDOW closest AS (PARTITION BY movie_id ORDER BY similarity DESC, n_common DESC, other_movie_id)
QUALIFY place <= 10
