-- The verdicts of the seven checks on each load of some staged trips.
SELECT *, 7 - passed_checks AS failed_checks
FROM (
    SELECT load_no, count(*) AS row_count,
        bool_and(trip_id IS NOT NULL AND trip_date IS NOT NULL AND fare IS NOT NULL) AS nulls_ok,
        count(*) FILTER (least(fare, tips, tolls, extras, trip_total, trip_miles, trip_seconds) < 0)
            = 0 AS non_negative_ok,
        count(DISTINCT trip_id) = count(*) AS unique_ok,
        count(*) FILTER (trip_end_timestamp < trip_start_timestamp) = 0 AS temporal_ok,
        count(*) FILTER (is_outlier = 1) AS outlier_count,
        round(100 * outlier_count / count(*), 4) < 1 AS outliers_ok,
        count(*) FILTER (abs(trip_total - (fare + tips + tolls + extras)) > 0.10)
            AS inconsistent_count,
        coalesce(bool_and(trip_date BETWEEN '2025-12-03' AND '2026-01-31'), false) AS date_range_ok,
        1 + nulls_ok::int + non_negative_ok::int + unique_ok::int + temporal_ok::int
            + outliers_ok::int + date_range_ok::int AS passed_checks
    FROM {input}
    GROUP BY load_no
)
