-- Both ends of every clean trip; an end outside the city is area -1.
SELECT 'pickup' AS side, coalesce(pickup_community_area, -1) AS community_area, trip_total
FROM $clean_trips
UNION ALL
SELECT 'dropoff', coalesce(dropoff_community_area, -1), trip_total FROM $clean_trips
