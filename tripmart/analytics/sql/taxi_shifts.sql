WITH rides AS (
    SELECT *, trip_start_timestamp AS began, coalesce(trip_end_timestamp, began) AS ended
    FROM $clean_trips WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
),
marked AS (
    SELECT *, coalesce(began >= INTERVAL 4 HOUR + max(ended) OVER (
        PARTITION BY taxi_id ORDER BY began, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM rides
)
SELECT taxi_id, min(began) AS shift_start, max(ended) AS shift_end, count(*) AS total_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    coalesce(sum(trip_seconds), 0)::bigint AS total_trip_seconds
FROM (SELECT *, sum(opens::int) OVER (PARTITION BY taxi_id ORDER BY began) AS shift FROM marked)
GROUP BY taxi_id, shift
