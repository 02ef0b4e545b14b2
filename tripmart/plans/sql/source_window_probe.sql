WITH counts AS (
    SELECT trip_date, count(*) AS record_count FROM $staged_feed
    WHERE trip_date IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, record_count >= (
        SELECT list_sort(list(record_count))[(count(*) + 1) // 2] FROM counts) / 2 AS is_complete
    FROM counts
)
SELECT *,
    (SELECT max(trip_date) FROM marked WHERE is_complete) - trip_date BETWEEN 0 AND 59 AS in_window
FROM marked
