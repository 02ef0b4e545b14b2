WITH stored AS (
    SELECT * EXCLUDE (
        trip_date, trip_hour, trip_weekday, revenue_per_mile, tip_rate, is_outlier, load_no)
    FROM $staged_trips
),
figures AS (
    SELECT {
        'kind': typeof(min(COLUMNS(*))), 'nulls': count(*) - count(COLUMNS(*)),
        'values': count(DISTINCT COLUMNS(*)), 'least': min(COLUMNS(*))::text,
        'most': max(COLUMNS(*))::text, 'longest': max(length(COLUMNS(*)::text))}
    FROM stored
)
SELECT column_name, f.nulls AS null_count, f.values AS distinct_count,
    CASE WHEN f.kind != 'VARCHAR' THEN try_cast(f.least AS double) END AS min_number,
    CASE WHEN f.kind != 'VARCHAR' THEN try_cast(f.most AS double) END AS max_number,
    CASE WHEN f.kind = 'TIMESTAMP' THEN try_cast(f.least AS timestamp) END AS min_time,
    CASE WHEN f.kind = 'TIMESTAMP' THEN try_cast(f.most AS timestamp) END AS max_time,
    CASE WHEN f.kind = 'VARCHAR' THEN f.longest::int END AS max_length
FROM figures UNPIVOT (f FOR column_name IN (COLUMNS(*)))
