SELECT payment_type, count(*) AS total_trips, count(*) FILTER (tips > 0) AS tipped_trips,
    coalesce(sum(tips), 0)::decimal(20, 2) AS total_tips,
    avg(tips::double / fare::double) FILTER (fare > 0) AS avg_tip_rate
FROM $clean_trips GROUP BY payment_type
