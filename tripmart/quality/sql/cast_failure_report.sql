WITH cells AS $typed_cells,
commonest AS (
    SELECT field_name, text AS top_junk, count(*) AS times
    FROM cells WHERE text IS NOT NULL AND NOT valid
    GROUP BY field_name, text
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY times DESC, text) = 1
)
SELECT field_name,
    count(*) FILTER (text IS NULL) AS missing_count,
    count(text) FILTER (NOT valid) AS junk_count,
    count(*) FILTER (valid) AS valid_count,
    top_junk, coalesce(times, 0) AS top_junk_count
FROM cells LEFT JOIN commonest USING (field_name)
GROUP BY ALL
