SELECT record_id, trip_id, published_at, trip_start_timestamp,
    max(trip_start_timestamp) FILTER (trip_start_timestamp <= published_at) OVER (
        ORDER BY published_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS cursor_at
FROM $staged_feed
QUALIFY trip_start_timestamp < cursor_at - INTERVAL 14 DAY
