SELECT trip_date, coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    avg(fare)::double AS avg_fare, count(DISTINCT taxi_id) AS active_taxis
FROM $clean_trips WHERE trip_date IS NOT NULL
GROUP BY trip_date
