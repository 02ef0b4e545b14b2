SELECT side, community_area, count(*) AS total_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue, avg_latitude, avg_longitude
FROM $trip_ends LEFT JOIN $zone_coords USING (community_area)
GROUP BY ALL
