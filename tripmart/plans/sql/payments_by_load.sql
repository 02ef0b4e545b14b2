-- The payment mart of each load of some staged trips.
SELECT trip_date, payment_type, company,
    count(trip_id) AS total_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    coalesce(sum(tips), 0)::decimal(20, 2) AS total_tips,
    coalesce(sum(fare), 0)::decimal(20, 2) AS total_fare,
    load_no
FROM {input}
WHERE is_outlier = 0 AND trip_date IS NOT NULL AND payment_type IS NOT NULL AND company IS NOT NULL
GROUP BY ALL
