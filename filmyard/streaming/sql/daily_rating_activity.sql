-- The number and mean of valid ratings per UTC day and film language.
-- uses: valid_ratings
WITH films AS (
    SELECT id AS movie_id, original_language
    FROM film_catalogue
    WHERE adult = 'False'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
)
SELECT
    DATE '1970-01-01' + (rated_at // 86400)::INT AS rating_date,
    coalesce(original_language, 'unknown') AS film_language,
    count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid_ratings LEFT JOIN films USING (movie_id)
GROUP BY ALL
