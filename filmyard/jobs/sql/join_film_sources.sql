-- uses: clean_wiki_films, clean_catalogue
SELECT
    row_no, rec_no, imdb_id, c.id AS kaggle_id,
    w.title AS title_wiki, c.title AS title_kaggle,
    running_time, runtime,
    w.budget AS budget_wiki, c.budget AS budget_kaggle,
    box_office, revenue,
    w.release_date AS release_date_wiki, c.release_date AS release_date_kaggle,
    w.languages AS languages_wiki, original_language,
    w.production_companies AS companies_wiki, c.production_companies
FROM clean_wiki_films w JOIN clean_catalogue c USING (imdb_id)
