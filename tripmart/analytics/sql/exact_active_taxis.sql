-- The true figures that the merged sketches estimate.
SELECT grain, date_trunc(grain, trip_start_timestamp)::date AS period_start,
    coalesce(pickup_community_area, -1) AS pickup_community_area,
    count(*) AS trip_count, count(DISTINCT taxi_id) AS active_taxis
FROM trips, (VALUES ('day'), ('week'), ('month')) AS grains (grain)
WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
GROUP BY 1, 2, 3
