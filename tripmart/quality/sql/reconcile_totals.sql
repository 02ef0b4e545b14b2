WITH inconsistent AS (
    SELECT trip_total - (fare + tips + tolls + extras + 0.50) AS residual
    FROM trips WHERE abs(residual) > 0.10
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, abs(residual)))::int AS residual_rank,
    abs(residual)::decimal(20, 2) AS abs_residual,
    count(*) AS trip_count,
    (SELECT count(*) FROM inconsistent) AS inconsistent_trips,
    (SELECT count(*) FROM inconsistent WHERE residual < -0.10) AS overcorrected_trips
FROM inconsistent
GROUP BY abs(residual)
QUALIFY residual_rank <= 10
