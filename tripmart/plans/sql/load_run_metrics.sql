WITH fact AS $first_versions,
loads AS (
    SELECT load_no, count(*) AS rows_read, count(*) - count(trip_id) AS null_id_rows
    FROM trip_loads GROUP BY ALL
),
runs AS (
    SELECT *,
        (SELECT count(*) FROM fact WHERE fact.load_no = loads.load_no) AS inserted_rows,
        (SELECT max(trip_start_timestamp) FROM fact
            WHERE coalesce(fact.load_no < loads.load_no, true)) AS latest_before
    FROM loads
)
SELECT load_no, rows_read, inserted_rows,
    rows_read - inserted_rows - null_id_rows AS skipped_rows,
    null_id_rows,
    (SELECT count(*) FROM fact
        WHERE fact.load_no = runs.load_no AND trip_start_timestamp < latest_before) AS late_rows,
    (SELECT count(*) FROM fact WHERE coalesce(fact.load_no <= runs.load_no, true)) AS fact_rows,
    (SELECT max(trip_start_timestamp) FROM fact
        WHERE coalesce(fact.load_no <= runs.load_no, true)) AS latest_start
FROM runs
