WITH pairs AS (
    SELECT coalesce(dropoff_community_area, -1) AS from_area,
        coalesce(lead(pickup_community_area) OVER taxi, -1) AS to_area,
        (epoch_us(lead(trip_start_timestamp) OVER taxi) - epoch_us(trip_end_timestamp)) / 6e7
            AS wait
    FROM $clean_trips
    WHERE taxi_id IS NOT NULL AND trip_date IS NOT NULL AND trip_end_timestamp IS NOT NULL
    WINDOW taxi AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, trip_id)
)
SELECT from_area, to_area, count(*) AS move_count, avg(wait) AS avg_wait_minutes
FROM pairs WHERE wait >= 0 AND wait < 240
GROUP BY from_area, to_area
