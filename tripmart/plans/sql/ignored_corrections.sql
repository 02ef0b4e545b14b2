WITH versions AS (
    SELECT trip_id, load_no, trip_total AS total,
        COLUMNS(* EXCLUDE (trip_id, load_no, trip_date, trip_hour, trip_weekday,
            revenue_per_mile, tip_rate, is_outlier))::text
    FROM $trip_versions WHERE trip_id IS NOT NULL
),
cells AS (
    SELECT *, first(content) OVER stored AS stored_content, first(total) OVER stored AS stored_total
    FROM versions
    UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (trip_id, load_no, total))))
    WINDOW stored AS (PARTITION BY trip_id, field ORDER BY load_no NULLS FIRST)
)
SELECT trip_id, load_no, string_agg(field, ',' ORDER BY field) AS changed_fields, stored_total,
    total AS loaded_total, total::decimal(19, 2) - stored_total AS total_change
FROM cells
WHERE content IS DISTINCT FROM stored_content
GROUP BY trip_id, load_no, stored_total, total
