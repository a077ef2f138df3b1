-- uses: join_film_sources
SELECT row_no, rec_no, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM join_film_sources
WHERE release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'
