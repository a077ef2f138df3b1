-- uses: typed_catalogue
SELECT
    id, row_no, delivery, imdb_id, title, budget, revenue, popularity, vote_count,
    count(*) OVER (PARTITION BY id) AS n_versions
FROM typed_catalogue
WHERE id IS NOT NULL AND adult IN ('True', 'False')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery DESC, row_no DESC) = 1
    AND adult = 'False'
