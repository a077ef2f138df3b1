WITH placed AS (
    SELECT row_number() OVER (ORDER BY rec_no) - 1 AS pos, rec_no, record_json FROM wiki_records
)
SELECT 'head' AS section, * FROM placed WHERE pos < 5
UNION ALL SELECT 'tail', * FROM placed WHERE pos >= (SELECT count(*) - 5 FROM placed)
UNION ALL SELECT 'middle', * FROM placed WHERE pos >= 3600 AND pos < 3605
