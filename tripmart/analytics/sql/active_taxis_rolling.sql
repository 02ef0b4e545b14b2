WITH worked AS (
    SELECT DISTINCT trip_date, taxi_id, min(trip_date) OVER (PARTITION BY taxi_id) AS first_day
    FROM $staged_trips WHERE trip_date IS NOT NULL
)
SELECT days.trip_date,
    count(DISTINCT taxi_id) FILTER (days.trip_date = worked.trip_date) AS taxis_1d,
    count(DISTINCT taxi_id) FILTER (days.trip_date - worked.trip_date < 7) AS taxis_7d,
    count(DISTINCT taxi_id) AS taxis_28d,
    count(DISTINCT taxi_id) FILTER (days.trip_date = first_day) AS new_taxis
FROM (SELECT DISTINCT trip_date FROM worked) AS days
JOIN worked ON days.trip_date - worked.trip_date BETWEEN 0 AND 27
GROUP BY days.trip_date
