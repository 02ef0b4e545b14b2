WITH RECURSIVE served AS MATERIALIZED (
    SELECT * FROM $staged_feed WHERE trip_start_timestamp >= '2025-12-03'
),
schedule (run_no, run_at, last_start) AS (
    VALUES (1, timestamp '2026-02-01', timestamp '2026-01-31 23:59:59'),
        (2, timestamp '2026-02-02', timestamp '2026-02-02'),
        (3, timestamp '2026-02-16', timestamp '2026-02-16'),
        (4, timestamp '2026-04-01', timestamp '2026-04-01')
),
runs AS (
    SELECT 0 AS run_no, NULL::timestamp AS first_start, timestamp '2025-12-03' AS cursor_after
    UNION ALL
    SELECT schedule.run_no, cursor_after - INTERVAL 14 DAY, greatest(cursor_after, (
        SELECT max(trip_start_timestamp) FROM served
        WHERE published_at <= run_at AND trip_start_timestamp <= last_start))
    FROM runs JOIN schedule ON schedule.run_no = runs.run_no + 1
),
inserted AS (
    SELECT served.*, run_no AS inserted_by
    FROM runs JOIN schedule USING (run_no)
    JOIN served
        ON published_at <= run_at AND trip_start_timestamp BETWEEN first_start AND last_start
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY run_no, trip_start_timestamp, record_id) = 1
),
stored_after AS (
    SELECT inserted.* REPLACE (run_no AS load_no)
    FROM inserted JOIN schedule ON inserted_by <= run_no
)
SELECT run_no, cursor_after, daily.* EXCLUDE (load_no)
FROM $daily_by_load(stored_after) AS daily JOIN runs ON run_no = load_no
