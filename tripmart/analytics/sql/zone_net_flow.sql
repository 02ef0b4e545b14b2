SELECT community_area,
    count(*) FILTER (side = 'pickup') AS pickups,
    count(*) FILTER (side = 'dropoff') AS dropoffs,
    pickups - dropoffs AS net_flow,
    coalesce(sum(trip_total) FILTER (side = 'pickup'), 0)::decimal(20, 2) AS pickup_revenue,
    pickup_revenue::double / nullif(pickups, 0) AS revenue_per_pickup
FROM $trip_ends GROUP BY community_area
