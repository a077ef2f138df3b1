-- uses: join_film_sources
WITH cells AS (
    SELECT row_no, imdb_id, unnest([
        {column_name: 'title_wiki', own: title_wiki, other: title_kaggle},
        {column_name: 'title_kaggle', own: title_kaggle, other: title_wiki},
        {column_name: 'release_date_wiki', own: release_date_wiki::TEXT,
            other: release_date_kaggle::TEXT},
        {column_name: 'release_date_kaggle', own: release_date_kaggle::TEXT,
            other: release_date_wiki::TEXT}
    ], recursive := true)
    FROM join_film_sources
)
SELECT row_no, column_name, imdb_id, coalesce(other, '') <> '' AS other_has_value
FROM cells
WHERE coalesce(own, '') = ''
