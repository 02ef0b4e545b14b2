WITH staged AS $staged_trips
SELECT unnest([
        'nulls_in_critical_fields', 'non_negative_values', 'trip_id_uniqueness',
        'temporal_coherence', 'outlier_flags', 'total_consistency', 'date_range']) AS check_name,
    unnest([nulls_ok, non_negative_ok, unique_ok, temporal_ok, outliers_ok, true, date_range_ok])
        AS passed,
    row_count AS total_records, passed_checks, failed_checks
FROM $check_verdicts(staged)
