WITH cells AS (
    SELECT 'adult' AS field, adult AS field_value FROM film_catalogue WHERE adult IS NOT NULL
    UNION ALL
    SELECT 'video', video FROM film_catalogue WHERE adult = 'False'
    UNION ALL
    SELECT 'video_flag', if(video = 'True', 'true', 'false')
    FROM film_catalogue WHERE adult = 'False'
)
SELECT
    field,
    (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, field_value NULLS LAST))::INT
        AS place,
    field_value, count(*) AS n
FROM cells
GROUP BY field, field_value
