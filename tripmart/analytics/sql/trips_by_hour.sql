SELECT trip_hour, count(*) AS total_trips FROM $clean_trips
WHERE trip_hour IS NOT NULL GROUP BY trip_hour
