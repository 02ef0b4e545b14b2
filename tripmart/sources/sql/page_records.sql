-- One row per record of a readable page, with its 21 text fields.
SELECT page_no, position, record, unnest(json_transform(record, '{
    "trip_id": "varchar", "taxi_id": "varchar",
    "trip_start_timestamp": "varchar", "trip_end_timestamp": "varchar",
    "trip_seconds": "varchar", "trip_miles": "varchar",
    "pickup_community_area": "varchar", "dropoff_community_area": "varchar",
    "fare": "varchar", "tips": "varchar", "tolls": "varchar", "extras": "varchar",
    "trip_total": "varchar", "payment_type": "varchar", "company": "varchar",
    "pickup_centroid_latitude": "varchar", "pickup_centroid_longitude": "varchar",
    "dropoff_centroid_latitude": "varchar", "dropoff_centroid_longitude": "varchar",
    "pickup_census_tract": "varchar", "dropoff_census_tract": "varchar"}'))
FROM (
    SELECT page_no, generate_subscripts(records, 1)::int AS position, unnest(records) AS record
    FROM $readable_pages
)
