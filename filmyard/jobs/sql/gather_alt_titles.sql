-- uses: page_entries, judged_pages, alt_title_keys
SELECT
    rec_no, field AS title_key, items AS titles,
    (count(*) OVER (PARTITION BY rec_no))::INT AS n_alt_keys, url
FROM page_entries JOIN judged_pages USING (rec_no)
WHERE field IN (FROM alt_title_keys)
