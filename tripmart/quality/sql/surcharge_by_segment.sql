SELECT date_trunc('week', trip_start_timestamp)::date AS week_start, company, payment_type,
    count(*) AS trip_count,
    count(*) FILTER (gap BETWEEN -0.10 AND 0.10) AS no_gap_trips,
    count(*) FILTER (gap BETWEEN 0.40 AND 0.60) AS surcharge_trips,
    trip_count - no_gap_trips - surcharge_trips AS other_gap_trips,
    sum(gap)::decimal(20, 2) AS total_gap
FROM (SELECT *, trip_total - (fare + tips + tolls + extras) AS gap FROM trips)
WHERE trip_start_timestamp IS NOT NULL AND gap IS NOT NULL
GROUP BY 1, 2, 3
