-- One row per catalogue row and cell, as text.
SELECT row_no, field, cell
FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, delivery))::VARCHAR FROM film_catalogue)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_no))))
