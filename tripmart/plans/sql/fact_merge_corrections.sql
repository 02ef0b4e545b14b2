WITH versions AS (
    SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
        pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
        payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
        dropoff_centroid_latitude, dropoff_centroid_longitude, load_no
    FROM $trip_versions WHERE trip_id IS NOT NULL
),
original AS (SELECT * EXCLUDE (load_no) FROM versions WHERE load_no IS NULL),
final AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY load_no DESC NULLS LAST) = 1
),
different AS (SELECT * EXCLUDE (load_no) FROM final EXCEPT SELECT * FROM original)
SELECT *, CASE
    WHEN trip_id NOT IN (SELECT trip_id FROM original) THEN 'inserted'
    WHEN trip_id IN (SELECT trip_id FROM different) THEN 'updated'
    ELSE 'unchanged' END AS merge_action
FROM final
