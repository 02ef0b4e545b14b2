-- Each typed field of each record of the feed: its text, and whether that text is valid.
WITH records AS (SELECT DISTINCT * FROM trip_feed),
texts AS (
    SELECT record_id, COLUMNS('(seconds|area|miles|itude|fare|tips|tolls|extras|total|timestamp)\z')
    FROM records
),
verdicts AS (
    SELECT record_id,
        COLUMNS('(seconds|area|miles|itude|fare|tips|tolls|extras|total|timestamp)\z') IS NOT NULL
    FROM $staged_feed
)
SELECT record_id, field_name, text, valid
FROM (FROM texts UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (record_id)))))
JOIN (FROM verdicts UNPIVOT (valid FOR field_name IN (COLUMNS(* EXCLUDE (record_id)))))
    USING (record_id, field_name)
