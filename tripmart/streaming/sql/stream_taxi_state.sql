SELECT taxi_id, count(*) OVER taxi AS total_trips,
    coalesce(sum(trip_total) OVER taxi, 0)::decimal(20, 2) AS total_revenue,
    min(trip_start_timestamp) OVER taxi AS first_start,
    trip_id AS last_trip_id, trip_start_timestamp AS last_start,
    dropoff_community_area AS last_dropoff_area
FROM $clean_trips WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
WINDOW taxi AS (PARTITION BY taxi_id)
QUALIFY row_number() OVER (taxi ORDER BY trip_start_timestamp DESC, trip_id DESC) = 1
