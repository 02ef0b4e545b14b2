WITH versions AS (SELECT * REPLACE (coalesce(company, '') AS company) FROM $trip_versions)
SELECT * FROM $payments_by_load(versions)
QUALIFY row_number() OVER (
    PARTITION BY trip_date, payment_type, company ORDER BY load_no DESC NULLS LAST) = 1
