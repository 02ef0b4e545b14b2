WITH fact AS $first_versions
SELECT * FROM $zone_figures(fact)
