-- The first row of each film in the movies table.
-- uses: reconcile_movies
FROM reconcile_movies QUALIFY row_no = min(row_no) OVER (PARTITION BY imdb_id)
