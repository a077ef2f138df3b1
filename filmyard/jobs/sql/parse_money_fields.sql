-- uses: page_amounts
SELECT
    rec_no,
    max(dollars) FILTER (field = 'Box office') AS box_office,
    max(dollars) FILTER (field = 'Budget') AS budget
FROM wiki_records LEFT JOIN page_amounts USING (rec_no)
GROUP BY rec_no
