-- uses: page_entries, parse_money_fields, parse_running_times
WITH readings AS (
    SELECT
        rec_no, replace(lower(field), ' ', '_') AS column_name, text AS raw_text,
        CASE field WHEN 'Budget' THEN budget ELSE box_office END AS value
    FROM page_entries JOIN parse_money_fields USING (rec_no)
    WHERE field IN ('Box office', 'Budget')
    UNION ALL
    SELECT rec_no, 'running_time', time_text, running_time FROM parse_running_times
), judged AS (
    SELECT
        *,
        regexp_replace(raw_text, '[\pZ\x0b\x{85}]', ' ', 'g') AS plain,
        regexp_extract(raw_text, '[A-Z]*[$£€¥₹]') AS currency,
        CASE
            WHEN column_name = 'running_time' THEN CASE
                WHEN value = 0 AND regexp_matches(plain, '[1-9]') THEN 'read_as_zero'
                WHEN value % 60 <> 0 THEN NULL
                WHEN regexp_matches(plain, '\d[.,]\d+\s*h') THEN 'decimal_hours'
                WHEN regexp_matches(plain, '\d\s*ho?u?r?s?([,.]|\sand)\s*\d')
                    THEN 'minutes_dropped'
            END
            WHEN value IS NULL
                AND regexp_matches(plain, '\$\s*\d[\d.]*(\s*[mb]illi?on|,\d{3}).*[-—–]')
                THEN 'lost_to_dash'
            WHEN coalesce(value, 0) < 1000 AND regexp_matches(plain, '\$\s*\d{1,3}\.\d{3}')
                THEN 'dot_for_thousands'
            WHEN value IS NOT NULL AND currency LIKE '_%$' AND currency NOT IN ('US$', 'USD$')
                THEN 'foreign_dollars'
        END AS pitfall
    FROM readings
)
SELECT rec_no, column_name, raw_text, value, pitfall FROM judged WHERE pitfall IS NOT NULL
