-- uses: join_film_sources, reconcile_movies
WITH cells AS (
    SELECT unnest([
        {field: 'runtime', own: pair.runtime, wiki: running_time, final: movie.runtime},
        {field: 'budget', own: budget_kaggle::DOUBLE, wiki: budget_wiki, final: movie.budget},
        {field: 'revenue', own: pair.revenue, wiki: box_office, final: movie.revenue}
    ], recursive := true)
    FROM join_film_sources pair JOIN reconcile_movies movie USING (row_no)
)
SELECT
    field,
    CASE
        WHEN own IS NULL THEN 'catalogue_null' WHEN own <> 0 THEN 'catalogue_kept'
        WHEN wiki IS NULL THEN 'became_null' WHEN wiki = 0 THEN 'stayed_zero'
        ELSE 'filled_from_wiki'
    END AS outcome,
    count(*) AS n_rows, count(*) FILTER (wiki <> 0) AS n_wiki_known, sum(final) AS total
FROM cells
GROUP BY ALL
