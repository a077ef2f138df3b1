-- uses: typed_film_pages
WITH cells AS (
    SELECT
        rec_no, imdb_id, cell.id AS place, cell.key AS name,
        nullif(cell.value::TEXT, 'null') AS text
    FROM typed_film_pages page, json_each(to_json(page)) AS cell
    WHERE cell.key NOT IN ('rec_no', 'imdb_id')
), kept AS (
    FROM cells QUALIFY rec_no = min(rec_no) OVER (PARTITION BY imdb_id)
)
SELECT
    own.rec_no, imdb_id, kept.rec_no AS kept_rec_no,
    coalesce(list(name ORDER BY own.place) FILTER (own.text <> kept.text), []) AS conflicts,
    coalesce(list(name ORDER BY own.place) FILTER (own.text IS NOT NULL AND kept.text IS NULL), [])
        AS extras
FROM cells own JOIN kept USING (imdb_id, name)
WHERE own.rec_no <> kept.rec_no
GROUP BY ALL
