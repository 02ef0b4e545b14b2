WITH staged AS $derived(trip_loads)
SELECT * FROM $model_totals(staged)
