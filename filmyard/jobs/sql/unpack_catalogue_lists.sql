WITH cells AS (
    UNPIVOT (FROM film_catalogue WHERE adult = 'False')
    ON genres, production_companies, production_countries, spoken_languages
    INTO NAME field VALUE cell
), quoted AS (
    SELECT row_no, field, regexp_extract_all(cell, $$'name': ('[^']*'|"[^"]*")$$, 1) AS entries
    FROM cells
)
SELECT
    row_no, field, generate_subscripts(entries, 1)::INT AS pos, unnest(entries)[2:-2] AS entry_name
FROM quoted
