-- The five incremental runs with their cursors and records, for a one-row table of the lookback.
WITH RECURSIVE served AS MATERIALIZED (
    SELECT * FROM $staged_feed
    WHERE trip_start_timestamp BETWEEN '2025-12-03 00:00:00' AND '2026-01-31 23:59:59'
),
schedule (run_no, run_at) AS (
    VALUES (1, timestamp '2026-01-01'), (2, timestamp '2026-01-16'), (3, timestamp '2026-02-01'),
        (4, timestamp '2026-02-16'), (5, timestamp '2026-04-01')
),
runs AS (
    SELECT 0 AS run_no, NULL::timestamp AS run_at, NULL::timestamp AS cursor_before,
        timestamp '2025-12-03' AS cursor_after, lookback
    FROM {input}
    UNION ALL
    SELECT schedule.run_no, schedule.run_at, cursor_after,
        greatest(cursor_after, (
            SELECT max(trip_start_timestamp) FROM served
            WHERE published_at <= schedule.run_at
                AND trip_start_timestamp >= cursor_after - lookback)),
        lookback
    FROM runs JOIN schedule ON schedule.run_no = runs.run_no + 1
)
SELECT run_no, cursor_before, cursor_after, record_id, trip_id, trip_start_timestamp, trip_total,
    trip_id IS NOT NULL
        AND row_number() OVER (PARTITION BY trip_id ORDER BY run_no, record_id) = 1 AS inserted
FROM runs
LEFT JOIN served ON published_at <= run_at AND trip_start_timestamp >= cursor_before - lookback
WHERE run_no > 0
