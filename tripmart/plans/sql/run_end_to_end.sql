WITH staged AS (
    SELECT * FROM $staged_feed
    WHERE trip_start_timestamp BETWEEN '2025-12-03 00:00:00' AND '2026-01-31 23:59:59'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_start_timestamp, record_id) = 1
)
SELECT * EXCLUDE (load_no) FROM $daily_by_load(staged)
