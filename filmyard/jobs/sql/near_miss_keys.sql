-- uses: page_entries, synonym_ranks, alt_title_keys
WITH known AS (
    SELECT standard, field FROM synonym_ranks
    UNION ALL
    SELECT field, field
    FROM (
        SELECT unnest([
            'url', 'title', 'imdb_link', 'Box office', 'Budget', 'Language', 'Starring',
            'Cinematography', 'Based on', 'No. of episodes'
        ]) AS field
        UNION ALL FROM alt_title_keys
    )
), looks AS (
    SELECT
        field,
        regexp_replace(regexp_replace(lower(field), '[^\pL\pN]', '', 'g'), 's$', '') AS look
    FROM (SELECT field FROM known UNION SELECT field FROM page_entries)
), models AS (
    SELECT look, min(field) AS known_key, arg_min(standard, field) AS standard
    FROM known JOIN looks USING (field)
    GROUP BY look
), supplied AS (
    SELECT DISTINCT rec_no, standard, true AS found FROM page_entries JOIN known USING (field)
)
SELECT
    field, known_key, count(*) AS n_pages, count(*) - count(found) AS n_pages_without,
    min(delivery) AS first_delivery
FROM page_entries
JOIN looks USING (field)
JOIN models USING (look)
LEFT JOIN supplied USING (rec_no, standard)
WHERE field NOT IN (SELECT field FROM known)
GROUP BY ALL
