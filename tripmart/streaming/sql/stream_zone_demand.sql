SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    coalesce(pickup_community_area, -1) AS pickup_community_area,
    count(*) AS pickups,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp) - to_minutes(back) AS window_start
    FROM $clean_trips, range(0, 60, 15) AS steps (back)
    WHERE trip_start_timestamp IS NOT NULL
)
GROUP BY 1, 2, 3
