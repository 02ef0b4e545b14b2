WITH latest AS (
    SELECT * FROM $staged_feed WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id DESC) = 1
)
SELECT * EXCLUDE (load_no) FROM $payments_by_load(latest)
