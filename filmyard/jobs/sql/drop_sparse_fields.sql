-- uses: film_fields, dedupe_wiki_films
WITH counts AS (
    SELECT field, (SELECT count(*) FROM dedupe_wiki_films) AS n_films, count(*) FILTER (filled) AS n
    FROM film_fields JOIN dedupe_wiki_films USING (rec_no)
    GROUP BY field
)
SELECT field, n_films, n_films - n AS n_null, 10 * n_null < 9 * n_films AS kept FROM counts
