-- Every film page, copies included, with its cleaned columns.
-- uses: judged_pages, standard_entries
-- uses: parse_money_fields, parse_release_dates, parse_running_times
WITH lists AS (
    SELECT rec_no, map(list(field), list(items)) AS of FROM standard_entries GROUP BY ALL
)
SELECT
    rec_no, imdb_id, url, title, imdb_link, box_office, budget, release_date, running_time,
    lists.of['Language'] AS languages,
    lists.of['Country'] AS country,
    lists.of['Production company(s)'] AS production_companies,
    lists.of['Distributor'] AS distributor,
    lists.of['Producer(s)'] AS producers,
    lists.of['Director'] AS director,
    lists.of['Starring'] AS starring,
    lists.of['Cinematography'] AS cinematography,
    lists.of['Editor(s)'] AS editors,
    lists.of['Writer(s)'] AS writers,
    lists.of['Composer(s)'] AS composers,
    lists.of['Based on'] AS based_on
FROM judged_pages
JOIN lists USING (rec_no)
JOIN parse_money_fields USING (rec_no)
JOIN parse_release_dates USING (rec_no)
JOIN parse_running_times USING (rec_no)
WHERE verdict = 'film'
