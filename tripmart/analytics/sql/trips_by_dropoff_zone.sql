SELECT coalesce(dropoff_community_area, -1) AS dropoff_community_area, count(*) AS total_trips,
    (rank() OVER (ORDER BY total_trips DESC))::int AS trips_rank
FROM $clean_trips WHERE trip_date BETWEEN '2025-12-03' AND '2026-01-31'
GROUP BY 1
