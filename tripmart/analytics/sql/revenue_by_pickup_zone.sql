SELECT coalesce(pickup_community_area, -1) AS pickup_community_area,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    (rank() OVER (ORDER BY total_revenue DESC))::int AS revenue_rank
FROM $clean_trips WHERE trip_date BETWEEN '2025-12-03' AND '2026-01-31'
GROUP BY 1
