WITH staged AS $staged_trips
SELECT * FROM $model_totals(staged)
