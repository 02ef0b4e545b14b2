WITH positions AS $zone_coords,
routes AS (
    SELECT pickup_community_area,
        (row_number() OVER (
            PARTITION BY pickup_community_area ORDER BY count(*) DESC, dropoff_community_area
        ))::int AS route_rank,
        dropoff_community_area, count(*) AS total_trips,
        coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue
    FROM $clean_trips
    WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
    GROUP BY pickup_community_area, dropoff_community_area
)
SELECT routes.*,
    origin.avg_latitude AS pickup_latitude, origin.avg_longitude AS pickup_longitude,
    goal.avg_latitude AS dropoff_latitude, goal.avg_longitude AS dropoff_longitude
FROM routes
LEFT JOIN positions AS origin ON origin.community_area = pickup_community_area
LEFT JOIN positions AS goal ON goal.community_area = dropoff_community_area
WHERE route_rank <= 5
