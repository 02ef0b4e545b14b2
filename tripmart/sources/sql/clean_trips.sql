-- The stored trips that break no outlier rule.
SELECT * FROM $staged_trips WHERE is_outlier = 0
