-- Every row of the stored trips and of the later loads.
SELECT * FROM $staged_trips UNION ALL BY NAME SELECT * FROM $derived(trip_loads)
