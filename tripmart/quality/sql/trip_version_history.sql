WITH records AS (
    SELECT DISTINCT *, list_value(*COLUMNS(* EXCLUDE (
        record_id, published_at, pickup_centroid_location, dropoff_centroid_location))) AS content
    FROM trip_feed WHERE trip_id IS NOT NULL
),
compared AS (
    SELECT *,
        content IS DISTINCT FROM lag(content) OVER (PARTITION BY trip_id ORDER BY record_id)
            AS opens
    FROM records
),
numbered AS (
    SELECT *, (sum(opens::int) OVER (PARTITION BY trip_id ORDER BY record_id))::int AS version_no
    FROM compared
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id, version_no) AS record_count FROM numbered
)
SELECT trip_id, version_no, record_id, published_at AS valid_from,
    lead(published_at) OVER (PARTITION BY trip_id ORDER BY version_no) AS valid_to,
    record_count, fare, tips, trip_total
FROM counted WHERE opens
