WITH measured AS (
    SELECT * FROM (
        SELECT trip_id, unnest(['fare', 'trip_seconds']) AS measure,
            coalesce(pickup_community_area, -1) AS pickup_community_area,
            coalesce(dropoff_community_area, -1) AS dropoff_community_area,
            unnest([fare::decimal(14, 2), trip_seconds::decimal(14, 2)]) AS value
        FROM trips
    ) WHERE value IS NOT NULL
),
quartiles AS (
    SELECT measure, pickup_community_area, dropoff_community_area,
        list_sort(list(value))[ceil(count(*) / 4)::bigint] AS low,
        list_sort(list(value))[ceil(3 * count(*) / 4)::bigint] AS high
    FROM measured GROUP BY ALL
)
SELECT measured.* REPLACE (value::double AS value), low::double AS q1, high::double AS q3
FROM measured JOIN quartiles USING (measure, pickup_community_area, dropoff_community_area)
WHERE measured.value NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
