SELECT
    user_id, movie_id, rating, rated_at,
    CASE
        WHEN rated_at BETWEEN -9223372036 AND 9223372036 THEN make_timestamp(rated_at * 1000000)
    END AS rated_time
FROM ratings
