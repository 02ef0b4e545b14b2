-- One row per trip and known measure, under its pickup area.
SELECT * FROM (
    SELECT trip_id, unnest(['fare', 'trip_miles', 'trip_seconds']) AS measure,
        coalesce(pickup_community_area, -1) AS pickup_community_area,
        unnest([fare::double, trip_miles, trip_seconds::double]) AS value, is_outlier
    FROM $staged_trips
) WHERE value IS NOT NULL
