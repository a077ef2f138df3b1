-- uses: distinct_films, film_credits, film_rating_summary
SELECT
    person, count(*) AS n_films,
    min(year(release_date))::INT AS first_year, max(year(release_date))::INT AS last_year,
    sum(revenue) FILTER (revenue > 0) AS total_revenue,
    coalesce(sum(rated.n_ratings), 0)::BIGINT AS n_ratings,
    sum(rated.n_ratings * rated.mean_rating) / sum(rated.n_ratings) AS mean_rating
FROM distinct_films
JOIN film_credits USING (imdb_id)
LEFT JOIN film_rating_summary rated ON movie_id = kaggle_id
WHERE credit_role = 'director'
GROUP BY person
