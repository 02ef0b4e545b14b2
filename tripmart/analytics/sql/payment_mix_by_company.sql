SELECT company, payment_type, count(*) AS total_trips,
    (sum(count(*)) OVER (PARTITION BY company))::bigint AS company_trips,
    total_trips / company_trips AS trip_share
FROM $paid_trips GROUP BY company, payment_type
