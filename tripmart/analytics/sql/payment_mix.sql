SELECT payment_type, count(*) AS total_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    total_trips / sum(total_trips) OVER () AS trip_share,
    total_revenue::double / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM $paid_trips GROUP BY payment_type
