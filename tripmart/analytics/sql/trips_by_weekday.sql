SELECT trip_weekday, count(*) AS total_trips FROM $clean_trips
WHERE trip_weekday IS NOT NULL GROUP BY trip_weekday
