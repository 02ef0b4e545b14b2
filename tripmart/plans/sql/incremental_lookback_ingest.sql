WITH setting AS (SELECT INTERVAL 14 DAY AS lookback)
SELECT trip_id, run_no, record_id, trip_start_timestamp, trip_total
FROM $incremental_fetches(setting)
WHERE inserted
