WITH firsts AS (
    SELECT company, (epoch_us(published_at) - epoch_us(trip_start_timestamp)) / 3.6e9 AS hours
    FROM $staged_feed WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id) = 1
)
SELECT company, count(*) AS trip_count,
    list_sort(list(hours))[ceil(0.5 * count(*))::bigint] AS median_lag_hours,
    list_sort(list(hours))[ceil(0.95 * count(*))::bigint] AS p95_lag_hours,
    max(hours) AS max_lag_hours,
    count(*) FILTER (hours > 336) AS over_14_days,
    count(*) FILTER (hours < 0) AS future_starts
FROM firsts WHERE hours IS NOT NULL
GROUP BY company
