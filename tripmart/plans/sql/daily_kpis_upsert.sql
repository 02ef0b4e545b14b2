WITH versions AS $trip_versions
SELECT * FROM $daily_by_load(versions)
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY load_no DESC NULLS LAST) = 1
