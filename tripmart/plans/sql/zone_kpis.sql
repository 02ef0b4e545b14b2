WITH staged AS $staged_trips
SELECT * FROM $zone_figures(staged)
