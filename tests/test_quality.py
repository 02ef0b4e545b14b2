import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_sorted_rows, staged, trip
from tripmart.quality.checks import (
    REPORT_FILE,
    Check,
    outlier_check,
    quality_report_query,
    summarize_checks,
    write_report,
)
from tripmart.quality.reconciliation import reconcile_totals


def test_report_file_includes_all_checks_and_details(spark, tmp_path):
    trips_df = staged(
        spark,
        trip("a", trip_total="13.10"),
        trip("b", trip_total="13.11"),
        trip(None, fare=None, trip_seconds=10_801, trip_miles=101),
    )
    write_report(trips_df, str(tmp_path))

    report = json.loads((tmp_path / REPORT_FILE).read_text())
    checks = {entry.pop("check"): entry for entry in report["checks"]}
    assert list(report) == ["generated_at", "total_records", "summary", "checks"]
    assert report["total_records"] == 3
    assert report["summary"] == {"total_checks": 7, "passed": 4, "failed": 3}
    assert checks["nulls_in_critical_fields"]["detail"] == {
        "trip_id": {"null_count": 1, "passed": False},
        "trip_start_timestamp": {"null_count": 0, "passed": True},
        "fare": {"null_count": 1, "passed": False},
    }
    assert checks["non_negative_values"]["detail"]["tips"] == {
        "negative_count": 0,
        "passed": True,
    }
    assert checks["trip_id_uniqueness"] == dict(
        passed=False, total=3, unique=2, duplicates=1
    )
    assert checks["temporal_coherence"] == {"passed": True, "incoherent_count": 0}
    assert checks["outlier_flags"] == {
        "passed": False,
        "outlier_count": 1,
        "outlier_rate_pct": 33.3333,
        "breakdown": {
            "trip_seconds_gt_3h": 1,
            "trip_miles_gt_100": 1,
            "negative_fare": 0,
            "end_before_start": 0,
        },
    }
    assert (
        checks["total_consistency"].items()
        >= {"passed": True, "inconsistent_count": 1}.items()
    )
    assert checks["date_range"] == {
        "passed": True,
        "expected_start": "2025-12-03",
        "expected_end": "2026-01-31",
        "actual_start": "2025-12-03",
        "actual_end": "2025-12-03",
    }


@pytest.mark.parametrize(("clean_trips", "passed"), [(99, False), (100, True)])
def test_outlier_check_fails_at_one_percent_threshold(spark, clean_trips, passed):
    trips_df = staged(spark, trip(fare=-1), *[trip()] * clean_trips)
    assert collect_sorted_rows(
        summarize_checks(trips_df, [outlier_check()]), "passed"
    ) == [(passed,)]


def test_empty_staging_fails_date_range_and_outlier_checks(spark):
    failed_df = summarize_checks(staged(spark)).filter("NOT passed")
    assert collect_sorted_rows(failed_df, "check_name") == [
        ("date_range",),
        ("outlier_flags",),
    ]


def test_report_supports_custom_checks(spark, tmp_path):
    tip_rate_check = Check(
        "modest_tips", "max(tip_rate) <= 1", {"highest": "max(tip_rate)"}
    )
    metrics_df = write_report(
        staged(spark, trip(tips=30)), str(tmp_path), [tip_rate_check]
    )
    assert collect_sorted_rows(metrics_df) == [
        ("modest_tips", "highest", 3.0, None, False)
    ]


def test_checks_fail_without_staging(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        quality_report_query(spark, str(tmp_path))


def test_surcharge_and_tolerance_are_configurable(spark):
    totals = ["14.00", "14.25", "14.26", "13.74", "13.00", None]
    trips_df = staged(spark, *(trip(trip_total=total) for total in totals))
    result = reconcile_totals(trips_df, surcharge=Decimal(1), tolerance=Decimal("0.25"))
    assert collect_sorted_rows(result) == [
        (1, Decimal("0.26"), 2, 3, 2),
        (2, Decimal(1), 1, 3, 2),
    ]
