SELECT trip_id, company, payment_type, trip_total,
    (trip_total - (fare + tips + tolls + extras + 0.50))::decimal(20, 2) AS residual,
    residual < -0.10 AS overcorrected
FROM trips WHERE abs(residual) > 0.10
