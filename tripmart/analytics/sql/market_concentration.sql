WITH shares AS (
    SELECT date_trunc('week', trip_date)::date AS week_start, company, sum(trip_total) AS revenue,
        revenue::double / sum(revenue) OVER (PARTITION BY week_start) AS share
    FROM $paid_trips GROUP BY 1, 2 HAVING revenue > 0
)
SELECT week_start, count(*) AS company_count,
    first(company ORDER BY revenue DESC, company) AS top_company,
    list_sum(max(share, 3)) AS top_three_share,
    sum(share * share) AS concentration_index
FROM shares GROUP BY week_start
