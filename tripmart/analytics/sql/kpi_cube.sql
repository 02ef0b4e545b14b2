SELECT grouping(week_start, company, payment_type)::int AS rollup_level,
    week_start, company, payment_type,
    count(*) AS total_trips, count(DISTINCT taxi_id) AS active_taxis,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    coalesce(sum(tips), 0)::decimal(20, 2) AS total_tips
FROM (SELECT *, date_trunc('week', trip_date)::date AS week_start FROM $clean_trips)
GROUP BY CUBE (week_start, company, payment_type)
HAVING count(*) > 0
