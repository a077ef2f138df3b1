-- uses: valid_ratings
SELECT user_id, movie_id, rating, rated_at, delivery
FROM valid_ratings
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, delivery DESC, rating DESC
)
