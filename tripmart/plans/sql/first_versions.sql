-- Each trip as it was first written.
SELECT * FROM $trip_versions
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY load_no NULLS FIRST) = 1
