-- The distinct pairs of a known user and a known film.
SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
