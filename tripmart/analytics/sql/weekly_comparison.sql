WITH weeks AS (
    SELECT date_trunc('week', trip_date)::date AS week_start,
        count(*) FILTER (is_outlier = 0) AS total_trips,
        coalesce(sum(trip_total) FILTER (is_outlier = 0), 0)::decimal(20, 2) AS total_revenue,
        (avg(fare) FILTER (is_outlier = 0))::double AS avg_fare,
        count(DISTINCT taxi_id) AS active_taxis
    FROM $staged_trips WHERE trip_date IS NOT NULL
    GROUP BY 1
)
SELECT weeks.*,
    weeks.total_trips / nullif(earlier.total_trips, 0) AS trips_ratio,
    weeks.total_revenue::double / nullif(earlier.total_revenue, 0) AS revenue_ratio,
    weeks.avg_fare / nullif(earlier.avg_fare, 0) AS avg_fare_ratio
FROM weeks LEFT JOIN weeks AS earlier ON earlier.week_start = weeks.week_start - 7
