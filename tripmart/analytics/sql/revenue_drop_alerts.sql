WITH days AS $daily_trend
SELECT days.trip_date, days.total_revenue, count(prior.trip_date)::int AS prior_days,
    avg(prior.total_revenue)::double AS moving_avg,
    CASE WHEN moving_avg > 0 THEN days.total_revenue / moving_avg END AS revenue_ratio,
    (moving_avg > 0 AND 5 * days.total_revenue * prior_days < 4 * sum(prior.total_revenue)) IS TRUE
        AS alert
FROM days LEFT JOIN days AS prior ON days.trip_date - prior.trip_date BETWEEN 1 AND 7
GROUP BY days.trip_date, days.total_revenue
