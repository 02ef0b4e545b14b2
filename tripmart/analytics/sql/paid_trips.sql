-- The clean trips that the payment mart covers.
SELECT * FROM $clean_trips
WHERE trip_date IS NOT NULL AND payment_type IS NOT NULL AND company IS NOT NULL
