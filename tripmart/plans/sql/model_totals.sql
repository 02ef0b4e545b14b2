-- The size and totals of the six tables after some staged trips were applied load by load.
WITH keyed AS (
    SELECT load_no, trip_id, trip_total, unnest([
        ('daily_kpis', [trip_date::text]),
        ('hourly_kpis', [trip_date::text, trip_hour::text]),
        ('zone_kpis', [
            coalesce(pickup_community_area, -1)::text, coalesce(dropoff_community_area, -1)::text]),
        ('payment_kpis', [trip_date::text, payment_type, company])
    ]) AS mart_row
    FROM {input} WHERE is_outlier = 0
),
last_written AS (
    SELECT mart_row[1] AS table_name, mart_row[2] AS key, trip_id, trip_total FROM keyed
    WHERE list_count(mart_row[2]) = len(mart_row[2])
    QUALIFY rank() OVER (PARTITION BY mart_row ORDER BY load_no DESC) = 1
),
fact AS (
    SELECT * FROM {input} WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY load_no) = 1
)
SELECT table_name, count(DISTINCT key) AS row_count, count(trip_id) AS total_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue
FROM (SELECT unnest(['daily_kpis', 'hourly_kpis', 'zone_kpis', 'payment_kpis']) AS table_name)
LEFT JOIN last_written USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'fact_trips', count(*), count(*), coalesce(sum(trip_total), 0)::decimal(20, 2) FROM fact
UNION ALL
SELECT 'zone_coords', count(DISTINCT community_area), NULL, NULL FROM $zone_points
