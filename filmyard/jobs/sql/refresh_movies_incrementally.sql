-- uses: dated_film_pages, typed_catalogue, reconcile_movies, dedupe_wiki_films
WITH steps AS (
    SELECT delivery AS step FROM wiki_records UNION SELECT delivery FROM film_catalogue
), pages_so_far AS (
    SELECT step, imdb_id, release_date
    FROM steps JOIN dated_film_pages ON delivery <= step
    QUALIFY row_number() OVER (PARTITION BY step, imdb_id ORDER BY rec_no) = 1
), entries AS (
    SELECT row_no, min(step) AS first_delivery
    FROM pages_so_far w JOIN typed_catalogue c USING (imdb_id)
    WHERE adult = 'False' AND c.delivery <= step
        AND (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
    GROUP BY row_no
)
SELECT row_no, rec_no, imdb_id, kaggle_id, title, runtime, budget, revenue, director, first_delivery
FROM reconcile_movies JOIN dedupe_wiki_films USING (imdb_id) JOIN entries USING (row_no)
