WITH records AS $page_records,
entries AS (
    SELECT page_no, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) = 'NULL' AS is_null
    FROM records
)
SELECT field_name, field_name IN $declared_fields AS declared,
    count(*) FILTER (NOT is_null) AS filled_records,
    count(*) FILTER (is_null) AS null_records,
    (SELECT count(*) FROM records) - count(*) AS absent_records,
    count(DISTINCT page_no) AS page_count, min(page_no) AS first_page, max(page_no) AS last_page
FROM entries
GROUP BY field_name
