WITH counted AS (
    SELECT trip_hour, trip_weekday, 1 / count(*) OVER () AS share
    FROM $clean_trips WHERE trip_date IS NOT NULL
)
SELECT trip_hour,
    coalesce(sum(share) FILTER (trip_weekday = 0), 0) AS monday,
    coalesce(sum(share) FILTER (trip_weekday = 1), 0) AS tuesday,
    coalesce(sum(share) FILTER (trip_weekday = 2), 0) AS wednesday,
    coalesce(sum(share) FILTER (trip_weekday = 3), 0) AS thursday,
    coalesce(sum(share) FILTER (trip_weekday = 4), 0) AS friday,
    coalesce(sum(share) FILTER (trip_weekday = 5), 0) AS saturday,
    coalesce(sum(share) FILTER (trip_weekday = 6), 0) AS sunday
FROM (SELECT range::int AS trip_hour FROM range(24)) LEFT JOIN counted USING (trip_hour)
GROUP BY trip_hour
