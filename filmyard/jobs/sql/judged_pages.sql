-- Every page with its verdict, its film id and its plain string fields.
-- uses: readable_pages, page_entries
WITH facts AS (
    SELECT
        rec_no,
        bool_or(field IN ('Director', 'Directed by')) AS has_director,
        bool_or(field = 'imdb_link') AS has_link,
        bool_or(field = 'No. of episodes') AS has_episodes,
        max(string) FILTER (field = 'url') AS url,
        max(string) FILTER (field = 'title') AS title,
        max(string) FILTER (field = 'imdb_link') AS imdb_link
    FROM page_entries
    GROUP BY rec_no
)
SELECT
    rec_no, delivery, has_director, has_episodes, url, title, imdb_link,
    nullif(regexp_extract(imdb_link, 'tt\d{7}'), '') AS imdb_id,
    CASE
        WHEN rec_no NOT IN (SELECT rec_no FROM readable_pages) THEN 'unreadable'
        WHEN has_director IS NOT TRUE THEN 'no_director'
        WHEN NOT has_link THEN 'no_link'
        WHEN has_episodes THEN 'series'
        ELSE 'film'
    END AS verdict
FROM wiki_records LEFT JOIN facts USING (rec_no)
