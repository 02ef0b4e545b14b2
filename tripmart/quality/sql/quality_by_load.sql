WITH loads AS $derived(trip_loads)
SELECT * FROM $check_verdicts(loads)
