SELECT trip_id, measure, pickup_community_area, value,
    (value - avg(value) OVER area) / nullif(stddev_samp(value) OVER area, 0) AS z_score,
    is_outlier = 1 AS rule_outlier
FROM $measurements
WINDOW area AS (PARTITION BY pickup_community_area, measure)
QUALIFY abs(z_score) > 3
