-- Text records with their numbers and times typed; junk is null.
WITH numbers AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(
            c, '(seconds|area|miles|itude|fare|tips|tolls|extras|total|timestamp|location)\z')),
        nullif(regexp_extract(
            COLUMNS('(seconds|area|miles|itude|fare|tips|tolls|extras|total)\z'),
            '\A *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z', 1), ''),
        try_cast(regexp_extract(
            regexp_replace(COLUMNS('timestamp\z'), '\A0000', ''),
            '\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?\z') AS timestamp)
    FROM {input}
)
SELECT COLUMNS(lambda c: NOT regexp_matches(
        c, '(seconds|area|miles|itude|fare|tips|tolls|extras|total)\z')),
    try_cast(COLUMNS('(miles|itude)\z') AS double),
    try_cast(round(try_cast(
        COLUMNS('(fare|tips|tolls|extras|total)\z') AS decimal(38, 24)), 2) AS decimal(10, 2)),
    CASE WHEN try_cast(COLUMNS('(seconds|area)\z') AS decimal(38, 24)) % 1 = 0
        THEN try_cast(COLUMNS('(seconds|area)\z') AS int) END
FROM numbers
