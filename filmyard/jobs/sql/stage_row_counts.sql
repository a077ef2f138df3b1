-- uses: judged_pages, dedupe_wiki_films, join_film_sources, reconcile_movies
SELECT 1 AS stage_no, 'wiki_raw' AS stage, count(*) AS n_rows FROM wiki_records
UNION ALL
SELECT 2, 'wiki_director_and_link', count(*) FROM judged_pages WHERE verdict IN ('film', 'series')
UNION ALL SELECT 3, 'wiki_films', count(*) FROM judged_pages WHERE verdict = 'film'
UNION ALL SELECT 4, 'wiki_deduped', count(*) FROM dedupe_wiki_films
UNION ALL SELECT 5, 'catalogue_raw', count(*) FROM film_catalogue
UNION ALL SELECT 6, 'catalogue_clean', count(*) FROM film_catalogue WHERE adult = 'False'
UNION ALL SELECT 7, 'joined', count(*) FROM join_film_sources
UNION ALL SELECT 8, 'movies', count(*) FROM reconcile_movies
UNION ALL SELECT 9, 'ratings_raw', count(*) FROM ratings
UNION ALL SELECT 10, 'rated_films', count(DISTINCT movie_id) FROM ratings WHERE isfinite(rating)
