SELECT trip_id, load_no, taxi_id, trip_start_timestamp, tips, trip_total, is_outlier
FROM $first_versions WHERE load_no IS NOT NULL
