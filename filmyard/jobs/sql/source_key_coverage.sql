-- uses: dedupe_wiki_films
WITH listed AS (
    SELECT imdb_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids
    FROM film_catalogue
    WHERE adult = 'False'
    GROUP BY imdb_id
)
SELECT
    imdb_id,
    CASE
        WHEN n_records IS NULL THEN 'catalogue_only' WHEN n_rows IS NULL THEN 'wiki_only'
        ELSE 'both'
    END AS found_in,
    coalesce(n_records, 0) AS n_pages,
    coalesce(n_rows, 0) AS n_catalogue_rows,
    coalesce(n_ids, 0) AS n_catalogue_ids
FROM dedupe_wiki_films FULL JOIN listed USING (imdb_id)
WHERE imdb_id IS NOT NULL
