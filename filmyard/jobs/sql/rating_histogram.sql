WITH finite AS (
    SELECT rating FROM ratings WHERE isfinite(rating)
), span AS (
    SELECT
        min(rating) - if(min(rating) = max(rating), 0.5, 0) AS lo,
        max(rating) + if(min(rating) = max(rating), 0.5, 0) AS hi
    FROM finite
    HAVING count(*) > 0
), counts AS (
    SELECT least(floor(10 * (rating - lo) / (hi - lo)) + 1, 10)::INT AS bin, count(*) AS n
    FROM finite, span
    GROUP BY ALL
)
SELECT
    bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_lo, lo + bin * (hi - lo) / 10 AS bin_hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM span) LEFT JOIN counts USING (bin)
