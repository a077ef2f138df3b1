-- The ratings with a user, a film, a value of the scale and a time in the years 1970 to 2099.
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AND rated_at BETWEEN 0 AND 4102444799
