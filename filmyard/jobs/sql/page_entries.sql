-- One row per page and key, with the value as a string, as a list and as flat text.
-- uses: readable_pages
WITH entries AS (
    SELECT rec_no, delivery, entry.key AS field, entry.value, json_type(entry.value) AS type
    FROM readable_pages, json_each(page) AS entry
    QUALIFY row_number() OVER (PARTITION BY rec_no, entry.key ORDER BY entry.id DESC) = 1
)
SELECT
    rec_no, delivery, field, type,
    CASE coalesce(type, 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'other'
    END AS kind,
    CASE WHEN kind = 'string' THEN value ->> '$' END AS string,
    CASE WHEN kind = 'list' THEN value ->> '$[*]' WHEN kind <> 'null' THEN [value ->> '$'] END
        AS items,
    CASE
        WHEN kind <> 'list' THEN string
        WHEN len(list_filter(json_type(value, '$[*]'), lambda t: t <> 'VARCHAR')) = 0
            THEN coalesce(array_to_string(items, ' '), '')
    END AS text
FROM entries
