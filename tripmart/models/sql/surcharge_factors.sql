WITH cells AS (
    SELECT (trip_total - (fare + tips + tolls + extras) = 0.50)::double AS hit,
        unnest(['payment_type', 'company', 'week', 'hour', 'pickup_area', 'dropoff_area',
            'distance', 'duration']) AS field_name,
        unnest([
            lower(trim(payment_type)), lower(translate(company, ' .,-', '')),
            date_trunc('week', trip_date)::text, trip_hour::text,
            pickup_community_area::text, dropoff_community_area::text,
            CASE WHEN trip_miles > -1 THEN trunc(log2(1 + trip_miles))::int::text END,
            CASE WHEN trip_seconds > 0 THEN trunc(log2(trip_seconds))::int::text END]) AS value
    FROM $staged_trips
),
deviations AS (
    SELECT *, hit - avg(hit) OVER (PARTITION BY field_name, value) AS unexplained
    FROM cells WHERE hit IS NOT NULL
)
SELECT field_name, count(DISTINCT [value]) AS value_count,
    1 - sum(unexplained ** 2) / nullif(count(*) - value_count, 0) / nullif(var_samp(hit), 0)
        AS variance_explained
FROM deviations GROUP BY field_name
