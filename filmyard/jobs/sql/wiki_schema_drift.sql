-- uses: film_fields, judged_pages
WITH films AS (
    SELECT delivery, min(rec_no) AS rec_no
    FROM judged_pages
    WHERE verdict = 'film'
    GROUP BY delivery, imdb_id
), counts AS (
    SELECT delivery, field, count(*) FILTER (filled) AS n_filled
    FROM films JOIN film_fields USING (rec_no)
    GROUP BY ALL
), grid AS (
    SELECT
        delivery, field, first_seen, n_films,
        n_films - coalesce(n_filled, 0) AS n_null, 10 * n_null < 9 * n_films AS kept
    FROM (SELECT delivery, count(*) AS n_films FROM films GROUP BY ALL)
    CROSS JOIN (SELECT field, min(delivery) AS first_seen FROM counts GROUP BY ALL)
    LEFT JOIN counts USING (delivery, field)
)
SELECT
    delivery, field, n_films, n_null, kept,
    delivery = first_seen AND was_kept IS NOT NULL AS is_new,
    CASE
        WHEN was_kept IS NULL THEN 'first' WHEN kept = was_kept THEN 'same'
        WHEN kept THEN 'gained' ELSE 'lost'
    END AS drift
FROM (SELECT *, lag(kept) OVER (PARTITION BY field ORDER BY delivery) AS was_kept FROM grid)
