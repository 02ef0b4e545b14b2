SELECT trip_id, min(trip_id) OVER ride AS kept_trip_id, count(*) OVER ride AS ride_copies,
    trip_total
FROM $staged_trips
WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
WINDOW ride AS (
    PARTITION BY taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
        pickup_community_area, dropoff_community_area, trip_total)
QUALIFY trip_id != kept_trip_id
