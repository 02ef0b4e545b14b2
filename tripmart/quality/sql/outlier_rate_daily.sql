SELECT trip_date, count(*) AS all_trips,
    count(*) FILTER (is_outlier = 1) AS outlier_count,
    100 * avg(is_outlier) AS outlier_rate_pct,
    count(*) FILTER (trip_seconds > 10800) AS trip_seconds_gt_3h,
    count(*) FILTER (trip_miles > 100) AS trip_miles_gt_100,
    count(*) FILTER (fare < 0) AS negative_fare,
    count(*) FILTER (trip_end_timestamp < trip_start_timestamp) AS end_before_start
FROM $staged_trips WHERE trip_date IS NOT NULL
GROUP BY trip_date
