WITH judged AS (
    SELECT delivery, CASE
        WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
            THEN 'missing_field'
        WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
        WHEN rated_at NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
        WHEN row_number() OVER copies = 1 THEN 'ok'
        ELSE 'resent'
    END AS verdict
    FROM ratings
    WINDOW copies AS (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY delivery)
)
SELECT
    delivery, verdict, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery) AS share
FROM judged
GROUP BY delivery, verdict
