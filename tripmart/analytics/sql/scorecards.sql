SELECT coalesce(sum(trip_total) FILTER (is_outlier = 0), 0)::decimal(20, 2) AS total_revenue,
    count(*) FILTER (is_outlier = 0) AS total_trips,
    (avg(fare) FILTER (is_outlier = 0))::double AS avg_fare,
    count(DISTINCT taxi_id) AS active_taxis,
    coalesce(sum(trip_seconds) FILTER (is_outlier = 0), 0)::bigint AS total_trip_seconds,
    coalesce(sum(tips) FILTER (is_outlier = 0), 0)::decimal(20, 2) AS total_tips,
    100 * avg(is_outlier) AS outlier_rate_pct
FROM $staged_trips
WHERE trip_date BETWEEN '2025-12-03' AND '2026-01-31'
