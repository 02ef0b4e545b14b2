WITH fact AS $first_versions
SELECT *,
    EXISTS (FROM fact WHERE load_no IS NOT NULL AND fact.trip_date = h.trip_date) AS date_changed
FROM $hourly_figures(fact) AS h
