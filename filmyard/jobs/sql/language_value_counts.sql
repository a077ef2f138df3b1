-- uses: join_film_sources, page_entries
WITH cells(source, kind, languages) AS (
    SELECT
        'wiki',
        CASE WHEN items IS NULL THEN 'missing' WHEN e.kind = 'list' THEN 'list' ELSE 'text' END,
        coalesce(items, [])
    FROM join_film_sources pair
    LEFT JOIN page_entries e ON e.rec_no = pair.rec_no AND field = 'Language'
    UNION ALL
    SELECT
        'catalogue',
        if(original_language IS NULL, 'missing', 'text'),
        if(original_language IS NULL, [], [original_language])
    FROM join_film_sources
)
SELECT
    source, kind, languages, count(*) AS n,
    (rank() OVER (PARTITION BY source ORDER BY count(*) DESC))::INT AS place
FROM cells
GROUP BY source, kind, languages
