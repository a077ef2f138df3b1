-- The pages whose text is a JSON object.
SELECT rec_no, delivery, page
FROM (
    SELECT *, CASE WHEN json_valid(record_json) THEN record_json::JSON END AS page
    FROM wiki_records
)
WHERE json_type(page) = 'OBJECT'
