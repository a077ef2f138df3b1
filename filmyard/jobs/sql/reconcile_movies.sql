-- uses: clean_wiki_films, clean_catalogue, find_false_matches
SELECT
    row_no, imdb_id, c.id AS kaggle_id, c.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(c.runtime = 0, running_time, c.runtime) AS runtime,
    if(c.budget = 0, w.budget, c.budget) AS budget,
    if(c.revenue = 0, box_office, c.revenue) AS revenue,
    c.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, c.production_companies, production_countries, distributor,
    producers, director, starring, cinematography, editors, writers, composers, based_on
FROM clean_wiki_films w JOIN clean_catalogue c USING (imdb_id)
WHERE row_no NOT IN (SELECT row_no FROM find_false_matches)
