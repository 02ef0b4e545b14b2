WITH records AS (
    SELECT * EXCLUDE (record),
        trip_id IS NOT NULL
            AND row_number() OVER (PARTITION BY trip_id ORDER BY page_no, position) > 1 AS repeated
    FROM $page_records
)
SELECT page_no, page_no IN (SELECT page_no FROM $readable_pages) AS readable,
    any_value(body_bytes) AS body_bytes,
    count(position) AS record_count,
    count(position) - count(trip_id) AS null_ids,
    count(*) FILTER (repeated) AS repeated_records,
    min(trip_start_timestamp) AS first_start,
    max(trip_start_timestamp) AS last_start
FROM (SELECT page_no, strlen(body) AS body_bytes FROM raw_pages)
LEFT JOIN $typed(records) USING (page_no)
GROUP BY page_no
