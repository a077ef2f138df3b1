-- uses: clean_wiki_films
WITH roles AS (
    UNPIVOT clean_wiki_films
    ON director, producers, writers, starring, cinematography, editors, composers
    INTO NAME credit_role VALUE people
), mentions AS (
    SELECT
        imdb_id, credit_role, generate_subscripts(people, 1) AS place,
        trim(regexp_replace(unnest(people), '\[\d+\]', '', 'g'), ' ') AS person
    FROM roles
)
SELECT
    imdb_id, credit_role, person,
    (row_number() OVER (PARTITION BY imdb_id, credit_role ORDER BY min(place)))::INT AS billing
FROM mentions
WHERE imdb_id IS NOT NULL AND person <> ''
GROUP BY imdb_id, credit_role, person
