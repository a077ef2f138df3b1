-- uses: page_amounts
WITH counts AS (
    SELECT
        delivery, field,
        coalesce(nullif(regexp_extract(text, '[A-Z]*[$£€¥₹]'), ''), 'none') AS currency,
        count(*) AS n_texts, count(dollars) AS n_parsed
    FROM page_amounts
    GROUP BY ALL
)
SELECT *, n_texts / sum(n_texts) OVER (PARTITION BY delivery, field) AS share FROM counts
