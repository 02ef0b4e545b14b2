WITH fact AS (SELECT * REPLACE (NULL::bigint AS load_no) FROM $first_versions)
SELECT trip_date,
    coalesce(stored.total_trips, 0) AS stored_trips,
    coalesce(stored.total_revenue, 0) AS stored_revenue,
    coalesce(rebuilt.total_trips, 0) AS rebuilt_trips,
    coalesce(rebuilt.total_revenue, 0) AS rebuilt_revenue
FROM $daily_kpis_upsert AS stored FULL JOIN $daily_by_load(fact) AS rebuilt USING (trip_date)
WHERE stored_trips != rebuilt_trips OR stored_revenue != rebuilt_revenue
