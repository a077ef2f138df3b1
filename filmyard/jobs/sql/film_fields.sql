-- One row per film page and field after gathering and merging, and whether the field is filled.
-- uses: standard_entries, gather_alt_titles, judged_pages
WITH fields AS (
    SELECT rec_no, field, kind <> 'null' AS filled
    FROM standard_entries e
    ANTI JOIN gather_alt_titles a ON a.rec_no = e.rec_no AND a.title_key = e.field
    WHERE field <> 'imdb_id'
    UNION ALL SELECT rec_no, 'alt_titles', true FROM gather_alt_titles
    UNION ALL SELECT rec_no, 'imdb_id', imdb_id IS NOT NULL FROM judged_pages
)
SELECT rec_no, field, bool_or(filled) AS filled FROM fields GROUP BY ALL
