SELECT published_at::date AS published_date, count(*) AS record_count,
    count(*) - count(trip_id) AS null_ids,
    count(*) - count(trip_start_timestamp) AS null_starts,
    count(*) - count(fare) AS null_fares,
    count(*) FILTER (least(fare, tips, tolls, extras, trip_total, trip_miles, trip_seconds) < 0)
        AS negative_records,
    count(*) FILTER (is_outlier = 1) AS outlier_count,
    outlier_count >= 0.01 * record_count AS alert
FROM $staged_feed GROUP BY 1
