WITH spans AS (SELECT * FROM trips WHERE trip_end_timestamp > trip_start_timestamp)
SELECT a.trip_id, a.taxi_id, a.trip_start_timestamp, a.trip_end_timestamp, count(*) AS overlap_count
FROM spans AS a
JOIN spans AS b ON a.taxi_id = b.taxi_id AND a.trip_id != b.trip_id
    AND a.trip_start_timestamp < b.trip_end_timestamp
    AND b.trip_start_timestamp < a.trip_end_timestamp
GROUP BY ALL
