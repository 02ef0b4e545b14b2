SELECT trip_id, record_id, published_at, trip_start_timestamp, tips, trip_total,
    count(*) OVER (PARTITION BY trip_id) - 1 AS rows_removed
FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id) = 1
