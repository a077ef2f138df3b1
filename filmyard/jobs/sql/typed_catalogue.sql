-- Every catalogue row with its seven typed cells; a cell that does not fit is null.
WITH typed AS (
    SELECT
        * EXCLUDE (budget, vote_count, popularity, revenue, runtime, vote_average, release_date),
        try_cast(regexp_extract(COLUMNS('^(budget|vote_count)$'), '^ *([+-]?\d+) *$', 1) AS BIGINT),
        try_cast(regexp_extract(
            COLUMNS('^(popularity|revenue|runtime|vote_average)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE),
        try_cast(regexp_extract(release_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS release_date
    FROM film_catalogue
)
SELECT * REPLACE (
    if(isfinite(popularity), popularity, NULL) AS popularity,
    if(isfinite(revenue), revenue, NULL) AS revenue,
    if(isfinite(runtime), runtime, NULL) AS runtime,
    if(isfinite(vote_average), vote_average, NULL) AS vote_average,
    if(year(release_date) > 0, release_date, NULL) AS release_date
)
FROM typed
