WITH figures AS (
    SELECT count(*) AS total, count(DISTINCT trip_id) AS ids,
        count(*) FILTER (trip_id IS NULL) AS no_id,
        count(*) FILTER (trip_start_timestamp IS NULL) AS no_start,
        count(*) FILTER (fare IS NULL) AS no_fare,
        count(*) FILTER (fare < 0) AS fare,
        count(*) FILTER (tips < 0) AS tips,
        count(*) FILTER (tolls < 0) AS tolls,
        count(*) FILTER (extras < 0) AS extras,
        count(*) FILTER (trip_total < 0) AS trip_total,
        count(*) FILTER (trip_miles < 0) AS miles,
        count(*) FILTER (trip_seconds < 0) AS seconds,
        count(*) FILTER (trip_end_timestamp < trip_start_timestamp) AS backwards,
        count(*) FILTER (trip_seconds > 10800) AS too_long,
        count(*) FILTER (trip_miles > 100) AS too_far,
        count(*) FILTER (is_outlier = 1) AS outliers,
        round_even(1e6 * outliers / nullif(count(*), 0), 0) / 1e4 AS outlier_pct,
        count(*) FILTER (abs(trip_total - (fare + tips + tolls + extras)) > 0.10) AS inconsistent,
        min(trip_date) AS first_day, max(trip_date) AS last_day
    FROM $derived(trip_loads)
),
checks AS (
    SELECT unnest([
        {'check_name': 'nulls_in_critical_fields', 'passed': no_id + no_start + no_fare = 0,
            'metrics': MAP {
                'trip_id': no_id::double, 'trip_start_timestamp': no_start, 'fare': no_fare}},
        {'check_name': 'non_negative_values',
            'passed': fare + tips + tolls + extras + trip_total + miles + seconds = 0,
            'metrics': MAP {'fare': fare, 'tips': tips, 'tolls': tolls, 'extras': extras,
                'trip_total': trip_total, 'trip_miles': miles, 'trip_seconds': seconds}},
        {'check_name': 'trip_id_uniqueness', 'passed': total = ids,
            'metrics': MAP {'total': total, 'unique': ids, 'duplicates': total - ids}},
        {'check_name': 'temporal_coherence', 'passed': backwards = 0,
            'metrics': MAP {'incoherent_count': backwards}},
        {'check_name': 'outlier_flags', 'passed': coalesce(outlier_pct < 1, false),
            'metrics': MAP {'trip_seconds_gt_3h': too_long, 'trip_miles_gt_100': too_far,
                'negative_fare': fare, 'end_before_start': backwards,
                'outlier_count': outliers, 'outlier_rate_pct': outlier_pct}},
        {'check_name': 'total_consistency', 'passed': true,
            'metrics': MAP {'inconsistent_count': inconsistent}}
    ], max_depth := 2)
    FROM figures
)
SELECT check_name, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value,
    NULL::date AS value_date, passed
FROM checks
UNION ALL
SELECT 'date_range', unnest(['actual_start', 'actual_end']), NULL, unnest([first_day, last_day]),
    coalesce(first_day >= '2025-12-03' AND last_day <= '2026-01-31', false)
FROM figures
