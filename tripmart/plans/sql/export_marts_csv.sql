SELECT 'daily_kpis' AS mart, row_number() OVER (ORDER BY trip_date) AS line_no,
    trip_date::text AS key_1, NULL::text AS key_2, NULL::text AS key_3, total_trips, total_revenue
FROM $daily_kpis
UNION ALL
SELECT 'hourly_kpis', row_number() OVER (ORDER BY trip_date, trip_hour),
    trip_date::text, trip_hour::text, NULL, total_trips, total_revenue
FROM $hourly_kpis
UNION ALL
SELECT 'zone_kpis',
    row_number() OVER (ORDER BY total_trips DESC, pickup_community_area, dropoff_community_area),
    pickup_community_area::text, dropoff_community_area::text, NULL, total_trips, total_revenue
FROM $zone_kpis
UNION ALL
SELECT 'zone_coords', row_number() OVER (ORDER BY community_area),
    community_area::text, NULL, NULL, NULL, NULL
FROM $zone_coords
UNION ALL
SELECT 'payment_kpis', row_number() OVER (ORDER BY trip_date, payment_type, company),
    trip_date::text, payment_type, company, total_trips, total_revenue
FROM $payment_kpis
