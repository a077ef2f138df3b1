-- uses: join_film_sources
SELECT row_no, imdb_id, title_wiki, title_kaggle
FROM join_film_sources
WHERE (title_wiki = title_kaggle) IS NOT TRUE
