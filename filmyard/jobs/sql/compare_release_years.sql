-- uses: join_film_sources
SELECT
    year(release_date_wiki)::INT AS wiki_year, year(release_date_kaggle)::INT AS catalogue_year,
    count(*) AS n, count(*) FILTER (release_date_wiki = release_date_kaggle) AS n_same_day,
    max(abs(release_date_wiki - release_date_kaggle))::INT AS max_gap_days
FROM join_film_sources
WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY ALL
