-- The hourly mart of some staged trips.
SELECT trip_date, trip_hour, trip_weekday,
    count(trip_id) AS total_trips,
    count(DISTINCT taxi_id) AS active_taxis,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    coalesce(sum(fare), 0)::decimal(20, 2) AS total_fare,
    coalesce(sum(tips), 0)::decimal(20, 2) AS total_tips,
    coalesce(sum(tolls), 0)::decimal(20, 2) AS total_tolls,
    coalesce(sum(extras), 0)::decimal(20, 2) AS total_extras,
    coalesce(sum(trip_seconds), 0)::bigint AS total_trip_seconds,
    coalesce(sum(trip_miles), 0) AS total_trip_miles
FROM {input}
WHERE is_outlier = 0 AND trip_date IS NOT NULL
GROUP BY ALL
