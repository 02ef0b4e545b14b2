WITH firsts AS (
    SELECT * EXCLUDE (record) FROM $page_records
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY page_no, position) = 1
),
typed_firsts AS $typed(firsts)
SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
    pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
    payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
    dropoff_centroid_latitude, dropoff_centroid_longitude,
    trip_date, trip_hour, trip_weekday, revenue_per_mile, tip_rate, is_outlier,
    pickup_census_tract, dropoff_census_tract
FROM $derived(typed_firsts)
