-- One row per cleaned catalogue row and column, with the typed cell as text.
-- uses: clean_catalogue
SELECT place AS row_no, field, cell
FROM (SELECT row_no AS place, COLUMNS(*)::VARCHAR FROM clean_catalogue)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (place))))
