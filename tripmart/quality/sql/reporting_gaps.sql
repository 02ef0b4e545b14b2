WITH reported AS (
    SELECT company, trip_date FROM $staged_trips
    WHERE company IS NOT NULL AND trip_date BETWEEN '2025-12-03' AND '2026-01-31'
),
missing AS (
    SELECT company, date '2025-12-03' + days::int AS trip_date
    FROM (SELECT DISTINCT company FROM reported), range(60) AS calendar (days)
    EXCEPT SELECT * FROM reported
)
SELECT company, min(trip_date) AS gap_start, max(trip_date) AS gap_end,
    count(*)::int AS missing_days
FROM (
    SELECT *, trip_date - (row_number() OVER (PARTITION BY company ORDER BY trip_date))::int AS run
    FROM missing
)
GROUP BY company, run
