WITH firsts AS (
    SELECT epoch_us(published_at) - epoch_us(trip_start_timestamp) AS micros
    FROM $staged_feed WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY record_id) = 1
),
lags AS (
    SELECT greatest(ceil(micros / 864e8), 0)::int AS lag_days FROM firsts WHERE micros IS NOT NULL
)
SELECT DISTINCT lag_days, count(*) OVER (PARTITION BY lag_days) AS trip_count,
    cume_dist() OVER (ORDER BY lag_days) AS covered_share
FROM lags
