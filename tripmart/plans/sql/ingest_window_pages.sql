WITH numbered AS (
    SELECT record_id, row_number() OVER (ORDER BY trip_start_timestamp, record_id) - 1 AS place
    FROM $staged_feed
    WHERE trip_start_timestamp BETWEEN '2025-12-03 00:00:00' AND '2026-01-31 23:59:59'
)
SELECT DISTINCT record_id, place // 50000 + 1 AS page_no, (place % 50000 + 1)::int AS position,
    trip_id, trip_start_timestamp, fare, company
FROM numbered JOIN trip_feed USING (record_id)
