SELECT variable, day_count, CASE WHEN isfinite(correlation) THEN correlation END AS correlation
FROM (
    SELECT unnest(['total_trips', 'active_taxis', 'total_trip_miles', 'total_trip_seconds'])
            AS variable,
        count(*) AS day_count,
        unnest([
            corr(total_trips, total_revenue), corr(active_taxis, total_revenue),
            corr(total_trip_miles, total_revenue), corr(total_trip_seconds, total_revenue)
        ]) AS correlation
    FROM $daily_kpis
)
