-- One row per page and standard field, from the strongest key present; other keys pass through.
-- uses: page_entries, synonym_ranks
SELECT
    rec_no, delivery, coalesce(standard, e.field) AS field, e.field AS source_key,
    standard IS NOT NULL AS has_rule, kind, string, items, text,
    (count(*) OVER rivals - 1)::INT AS n_discarded
FROM page_entries e LEFT JOIN synonym_ranks USING (field)
WINDOW rivals AS (PARTITION BY rec_no, coalesce(standard, e.field))
QUALIFY row_number() OVER (rivals ORDER BY rank) = 1
