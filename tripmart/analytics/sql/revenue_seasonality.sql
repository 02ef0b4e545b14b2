WITH days AS $daily_trend,
trends AS (
    SELECT trip_date, total_revenue,
        (SELECT CASE WHEN count(*) = 7 THEN avg(total_revenue)::double END
            FROM days AS near WHERE abs(near.trip_date - days.trip_date) <= 3) AS trend
    FROM days
),
factors AS (
    SELECT *,
        (SELECT avg(total_revenue / trend) FROM trends AS alike
            WHERE trend > 0 AND isodow(alike.trip_date) = isodow(trends.trip_date)
        ) AS weekday_factor
    FROM trends
)
SELECT *, total_revenue / nullif(weekday_factor, 0) AS adjusted_revenue FROM factors
