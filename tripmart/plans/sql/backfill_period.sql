WITH versions AS MATERIALIZED (
    SELECT *, trip_date BETWEEN '2025-12-03' AND '2026-01-31' AS in_period,
        (taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
            pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
            payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
            dropoff_centroid_latitude, dropoff_centroid_longitude) AS trip
    FROM $staged_feed
    WHERE trip_id IS NOT NULL
),
earlier AS (
    SELECT * FROM versions WHERE published_at <= '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id) = 1
),
latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id DESC) = 1
),
changed AS (
    SELECT latest.*, earlier.trip_id IS NULL AS is_new
    FROM latest LEFT JOIN earlier ON latest.trip_id = earlier.trip_id
    WHERE (latest.in_period OR earlier.in_period) AND latest.trip IS DISTINCT FROM earlier.trip
),
states AS (
    SELECT * REPLACE (0 AS load_no) FROM earlier
    UNION ALL BY NAME
    SELECT * REPLACE (1 AS load_no) FROM earlier ANTI JOIN changed USING (trip_id)
    UNION ALL BY NAME
    SELECT * REPLACE (1 AS load_no) FROM changed
),
daily AS $daily_by_load(states)
SELECT dates.*,
    coalesce(b.total_trips, 0) AS total_trips_before,
    coalesce(a.total_trips, 0) AS total_trips_after,
    coalesce(b.active_taxis, 0) AS active_taxis_before,
    coalesce(a.active_taxis, 0) AS active_taxis_after,
    coalesce(b.total_revenue, 0) AS total_revenue_before,
    coalesce(a.total_revenue, 0) AS total_revenue_after
FROM (
    SELECT trip_date, count(*) FILTER (is_new) AS inserted_trips,
        count(*) FILTER (NOT is_new) AS corrected_trips
    FROM states WHERE trip_date IS NOT NULL GROUP BY ALL
) AS dates
LEFT JOIN daily AS b ON b.trip_date = dates.trip_date AND b.load_no = 0
LEFT JOIN daily AS a ON a.trip_date = dates.trip_date AND a.load_no = 1
