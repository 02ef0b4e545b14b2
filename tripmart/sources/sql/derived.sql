-- Typed trips with non-finite doubles as null and the six derived fields.
SELECT *,
    trip_start_timestamp::date AS trip_date,
    hour(trip_start_timestamp)::int AS trip_hour,
    (isodow(trip_start_timestamp) - 1)::int AS trip_weekday,
    CASE WHEN trip_miles > 0
        THEN round_even(trip_total::double / trip_miles * 10000, 0) / 10000 END AS revenue_per_mile,
    CASE WHEN fare > 0
        THEN round_even(tips::double / fare::double * 10000, 0) / 10000 END AS tip_rate,
    CASE WHEN trip_seconds > 10800 OR trip_miles > 100 OR fare < 0
        OR trip_end_timestamp < trip_start_timestamp THEN 1 ELSE 0 END AS is_outlier
FROM (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '(miles|itude)\z')),
        CASE WHEN isfinite(COLUMNS('(miles|itude)\z')) THEN COLUMNS('(miles|itude)\z') END
    FROM {input}
)
