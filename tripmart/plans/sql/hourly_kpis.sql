WITH staged AS $staged_trips
SELECT * FROM $hourly_figures(staged)
