WITH declared AS (SELECT list(field_name) AS names FROM $declared_fields)
SELECT records.* EXCLUDE (record),
    coalesce(array_to_string(list_sort(list_distinct(
        list_filter(json_keys(record), lambda key: NOT list_contains(names, key)))), ','), ''
    ) AS extra_keys
FROM $page_records AS records, declared
