-- The rows of the demand forecast, with everything but the forecast itself.
WITH demand AS (
    SELECT pickup_community_area, trip_date, trip_hour, count(*) AS trips
    FROM $clean_trips WHERE pickup_community_area IS NOT NULL GROUP BY ALL
),
areas AS (
    SELECT DISTINCT pickup_community_area FROM demand
    WHERE trip_date BETWEEN '2025-12-03' AND '2026-01-24'
),
grid AS (
    SELECT pickup_community_area, date '2025-12-03' + day::int AS trip_date, hour::int AS trip_hour
    FROM areas, range(60) AS days (day), range(24) AS hours (hour)
)
SELECT pickup_community_area, trip_date, trip_hour, coalesce(trips, 0) AS actual_trips,
    avg(actual_trips) FILTER (trip_date <= '2026-01-24') OVER (
        PARTITION BY pickup_community_area, isodow(trip_date), trip_hour) AS baseline_trips
FROM grid LEFT JOIN demand USING (pickup_community_area, trip_date, trip_hour)
QUALIFY trip_date > '2026-01-24'
