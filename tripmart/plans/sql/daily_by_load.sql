-- The daily mart of each load of some staged trips.
SELECT trip_date, total_trips, active_taxis, total_revenue, total_fare, total_tips, total_tolls,
    total_extras, total_trip_miles, total_trip_seconds,
    (SELECT count(*) FROM {input} AS o
        WHERE o.is_outlier = 1 AND o.trip_date = d.trip_date
            AND o.load_no IS NOT DISTINCT FROM d.load_no) AS outlier_count,
    load_no
FROM (
    SELECT load_no, trip_date,
        count(trip_id) AS total_trips,
        count(DISTINCT taxi_id) AS active_taxis,
        coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
        coalesce(sum(fare), 0)::decimal(20, 2) AS total_fare,
        coalesce(sum(tips), 0)::decimal(20, 2) AS total_tips,
        coalesce(sum(tolls), 0)::decimal(20, 2) AS total_tolls,
        coalesce(sum(extras), 0)::decimal(20, 2) AS total_extras,
        coalesce(sum(trip_miles), 0) AS total_trip_miles,
        coalesce(sum(trip_seconds), 0)::bigint AS total_trip_seconds
    FROM {input}
    WHERE is_outlier = 0 AND trip_date IS NOT NULL
    GROUP BY ALL
) AS d
