-- The pages whose body is one JSON array of objects, with that array.
SELECT page_no, json_extract(document, '$[*]') AS records
FROM (SELECT page_no, try_cast(body AS json) AS document FROM raw_pages)
WHERE json_type(document) = 'ARRAY'
    AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
