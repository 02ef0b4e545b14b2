SELECT record_id, trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
    trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras,
    trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
    dropoff_centroid_latitude, dropoff_centroid_longitude, coalesce(junk, '') AS junk_fields
FROM $staged_feed
LEFT JOIN (
    SELECT record_id, string_agg(field_name, ',' ORDER BY field_name) AS junk
    FROM $typed_cells WHERE text IS NOT NULL AND NOT valid GROUP BY record_id
) USING (record_id)
