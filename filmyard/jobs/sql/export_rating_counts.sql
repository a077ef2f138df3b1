SELECT
    movie_id, 'rating_' || (rating + 0)::VARCHAR AS column_name,
    (dense_rank() OVER (ORDER BY rating))::INT AS column_no, count(user_id) AS n
FROM ratings
WHERE movie_id IS NOT NULL AND isfinite(rating)
GROUP BY movie_id, rating
