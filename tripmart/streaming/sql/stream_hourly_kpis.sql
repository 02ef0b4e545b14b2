WITH firsts AS (
    SELECT * FROM $staged_feed WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id) = 1
)
SELECT date_trunc('hour', trip_start_timestamp) AS hour_start, count(*) AS total_trips,
    count(DISTINCT taxi_id) AS active_taxis,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue
FROM firsts WHERE is_outlier = 0 AND trip_start_timestamp IS NOT NULL
GROUP BY 1
