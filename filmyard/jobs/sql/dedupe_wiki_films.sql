-- uses: judged_pages
SELECT rec_no, imdb_id, imdb_link, url, count(*) OVER (PARTITION BY imdb_id) AS n_records
FROM judged_pages
WHERE verdict = 'film'
QUALIFY rec_no = min(rec_no) OVER (PARTITION BY imdb_id)
