-- uses: join_film_sources, reconcile_movies
WITH figures AS (
    SELECT row_no, rec_no, imdb_id, unnest([
        {field: 'runtime', in_catalogue: runtime, on_page: running_time},
        {field: 'budget', in_catalogue: budget_kaggle::DOUBLE, on_page: budget_wiki},
        {field: 'revenue', in_catalogue: revenue, on_page: box_office}
    ], recursive := true)
    FROM join_film_sources SEMI JOIN reconcile_movies USING (row_no)
), ratios AS (
    SELECT *, greatest(in_catalogue, on_page) / least(in_catalogue, on_page) AS ratio
    FROM figures
    WHERE in_catalogue > 0 AND on_page > 0
)
SELECT
    * EXCLUDE (ratio),
    round(abs(log10(ratio / 1000 ** round(log(1000, ratio)))), 5) <= 0.47712 AS unit_slip
FROM ratios
WHERE round(log10(greatest(ratio, 1)), 5) > 0.47712
