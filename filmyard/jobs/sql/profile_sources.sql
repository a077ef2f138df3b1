-- uses: page_entries, catalogue_cells
WITH counts(source, field, data_type, n_rows, n_filled, n_empty) AS (
    SELECT
        'wiki', field, 'json', (SELECT count(*) FROM wiki_records),
        count(items), count(*) FILTER (string = '')
    FROM page_entries
    GROUP BY field
    UNION ALL
    SELECT
        'catalogue', column_name, if(column_name = 'id', 'bigint', 'string'),
        count(row_no), count(cell), count(*) FILTER (cell = '')
    FROM (DESCRIBE film_catalogue) LEFT JOIN catalogue_cells ON field = column_name
    WHERE column_name NOT IN ('row_no', 'delivery')
    GROUP BY column_name
    UNION ALL
    SELECT
        'ratings', unnest(['user_id', 'movie_id', 'rating', 'rated_at']),
        unnest(['bigint', 'bigint', 'double', 'bigint']), count(*),
        unnest([
            count(user_id), count(movie_id), count(*) FILTER (NOT isnan(rating)), count(rated_at)
        ]), 0
    FROM ratings
)
SELECT
    source, field, data_type, n_rows, n_rows - n_filled AS n_null, n_filled, n_empty,
    n_null / nullif(n_rows, 0) AS null_share
FROM counts
