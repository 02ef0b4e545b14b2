SELECT coalesce(pickup_community_area, -1) AS pickup_community_area, trip_hour,
    count(*) AS total_trips, count(fare) AS fare_count, avg(fare)::double AS avg_fare
FROM $clean_trips WHERE trip_hour IS NOT NULL
GROUP BY 1, 2
