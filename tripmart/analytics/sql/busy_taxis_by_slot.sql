WITH rides AS (
    SELECT taxi_id, trip_start_timestamp AS began, began + to_seconds(trip_seconds) AS ended
    FROM $clean_trips WHERE trip_start_timestamp IS NOT NULL AND trip_seconds > 0
),
slots AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, began), ended, INTERVAL 15 MINUTE))
        AS slot_start
    FROM rides
)
SELECT slot_start, count(*) AS trips_under_way, count(DISTINCT taxi_id) AS busy_taxis,
    sum(epoch_us(least(ended, slot_start + INTERVAL 15 MINUTE))
        - epoch_us(greatest(began, slot_start))) / 1e6 AS busy_seconds
FROM slots GROUP BY slot_start
