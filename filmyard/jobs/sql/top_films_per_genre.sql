-- uses: film_genres, film_rating_summary
SELECT
    genre,
    (row_number() OVER merit)::INT AS place,
    movie_id, title, n_ratings, mean_rating
FROM film_genres JOIN film_rating_summary USING (movie_id)
WHERE n_ratings >= 20
WINDOW merit AS (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movie_id)
QUALIFY place <= 10
