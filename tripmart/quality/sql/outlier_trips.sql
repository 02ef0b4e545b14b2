SELECT trip_id, taxi_id, company, trip_start_timestamp, trip_total,
    (trip_seconds > 10800) IS TRUE AS trip_seconds_gt_3h,
    (trip_miles > 100) IS TRUE AS trip_miles_gt_100,
    (fare < 0) IS TRUE AS negative_fare,
    (trip_end_timestamp < trip_start_timestamp) IS TRUE AS end_before_start,
    trip_seconds_gt_3h::int + trip_miles_gt_100::int + negative_fare::int + end_before_start::int
        AS rules_broken
FROM $staged_trips WHERE is_outlier = 1
