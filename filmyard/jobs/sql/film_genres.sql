-- The genres of each film id, from its first listed catalogue row.
-- uses: unpack_catalogue_lists
WITH films AS (
    SELECT id AS movie_id, row_no, title
    FROM film_catalogue
    WHERE adult = 'False' AND id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
)
SELECT movie_id, title, entry_name AS genre, min(pos) AS pos
FROM films JOIN unpack_catalogue_lists USING (row_no)
WHERE field = 'genres'
GROUP BY ALL
