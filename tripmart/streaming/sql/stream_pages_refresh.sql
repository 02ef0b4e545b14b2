WITH stored AS (SELECT *, NULL::bigint AS load_no FROM $stage_raw_pages WHERE trip_id IS NOT NULL)
SELECT * EXCLUDE (load_no) FROM $daily_by_load(stored)
