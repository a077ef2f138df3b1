-- Every film page, copies included, with its id and release date.
-- uses: judged_pages, parse_release_dates
SELECT rec_no, delivery, imdb_id, release_date
FROM judged_pages JOIN parse_release_dates USING (rec_no)
WHERE verdict = 'film'
