WITH setting AS (SELECT INTERVAL 0 DAY AS lookback)
SELECT run_no, cursor_before, cursor_after,
    count(record_id) AS fetched_records,
    count(*) FILTER (inserted) AS inserted_trips,
    (sum(count(*) FILTER (inserted)) OVER (ORDER BY run_no))::bigint AS stored_trips
FROM $incremental_fetches(setting)
GROUP BY run_no, cursor_before, cursor_after
