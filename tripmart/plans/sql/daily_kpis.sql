WITH staged AS $staged_trips
SELECT * EXCLUDE (load_no) FROM $daily_by_load(staged)
