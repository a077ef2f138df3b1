-- uses: dedupe_wiki_films, clean_catalogue, reconcile_movies
SELECT
    movie_id,
    CASE
        WHEN movie_id IN (SELECT id FROM clean_catalogue JOIN dedupe_wiki_films USING (imdb_id))
            THEN 'false_match'
        WHEN movie_id IN (SELECT id FROM clean_catalogue) THEN 'no_page'
        WHEN movie_id IN (SELECT id FROM film_catalogue) THEN 'adult_or_corrupt'
        ELSE 'not_in_catalogue'
    END AS reason,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings ANTI JOIN reconcile_movies ON kaggle_id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
