-- Both ends of some trips, where the area and both coordinates are known.
SELECT * FROM (
    SELECT pickup_community_area, pickup_centroid_latitude, pickup_centroid_longitude FROM {input}
    UNION ALL
    SELECT dropoff_community_area, dropoff_centroid_latitude, dropoff_centroid_longitude
    FROM {input}
) AS points (community_area, latitude, longitude)
WHERE COLUMNS(*) IS NOT NULL
