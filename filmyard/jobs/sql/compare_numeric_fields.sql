-- uses: join_film_sources
WITH points(comparison, x, y, width) AS (
    SELECT 'runtime', running_time, runtime, 10 FROM join_film_sources
    UNION ALL SELECT 'budget', budget_wiki, budget_kaggle, 1e7 FROM join_film_sources
    UNION ALL SELECT 'revenue', box_office, revenue, 1e8 FROM join_film_sources
    UNION ALL
    SELECT 'revenue_under_1bn', box_office, revenue, 1e7
    FROM join_film_sources WHERE box_office < 1e9
)
SELECT
    comparison,
    greatest(least(ceil(round(coalesce(x, 0)) / width), 1e6), -1e6)::BIGINT AS wiki_cell,
    greatest(least(ceil(round(coalesce(y, 0)) / width), 1e6), -1e6)::BIGINT AS catalogue_cell,
    count(*) AS n
FROM points
GROUP BY ALL
