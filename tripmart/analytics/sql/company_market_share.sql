SELECT company, count(*) AS total_trips,
    coalesce(sum(trip_total), 0)::decimal(20, 2) AS total_revenue,
    total_revenue::double / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
    (rank() OVER (ORDER BY total_revenue DESC))::int AS revenue_rank
FROM $paid_trips GROUP BY company
