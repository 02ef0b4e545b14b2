SELECT trip_date, count(*) AS fact_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS fact_revenue,
    count(*) FILTER (is_outlier = 1) AS outlier_trips,
    count(*) FILTER (dated) AS daily_trips,
    coalesce(sum(trip_total) FILTER (dated), 0)::decimal(20, 2) AS daily_revenue,
    count(*) FILTER (dated) AS hourly_trips,
    count(*) FILTER (paid) AS payment_trips,
    coalesce(sum(trip_total) FILTER (paid), 0)::decimal(20, 2) AS payment_revenue,
    count(*) FILTER (is_outlier = 0 AND NOT paid) AS lost_trips
FROM (
    SELECT *, is_outlier = 0 AND trip_date IS NOT NULL AS dated,
        dated AND payment_type IS NOT NULL AND company IS NOT NULL AS paid
    FROM $staged_trips
)
GROUP BY trip_date
