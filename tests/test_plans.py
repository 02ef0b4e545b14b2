"""Test physical plan properties that cannot be verified from query results on small datasets."""

import re

import pytest

from tests.support import physical_plan
from tripmart import catalog
from tripmart.schemas import TRIP_FIELDS


@pytest.fixture
def plan(spark, sample):
    return lambda name: physical_plan(catalog.queries()[name](spark, sample))


def get_scanned_columns(plan_text: str) -> list[str]:
    return re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_text))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("daily_kpis", 2),
        ("hourly_kpis", 2),
        ("zone_kpis", 2),
        ("zone_coords", 1),
        ("payment_kpis", 1),
        ("outlier_trips", 0),
        ("cast_trip_fields", 1),
        ("raw_page_audit", 2),
        ("taxi_shifts", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Join", plan_text)


def test_profile_reads_each_column_once(plan):
    assert sorted(get_scanned_columns(plan("column_profile"))) == sorted(TRIP_FIELDS)


def test_pages_and_records_are_each_parsed_once(plan):
    plan_text = plan("raw_page_audit")
    assert plan_text.count("from_json(ArrayType(ArrayType") == 1
    assert plan_text.count("from_json(StructField") == 1


def test_date_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(trip_start_timestamp,2025-12-03" in plan("scorecards")


def test_mart_report_prunes_unused_columns(plan):
    assert {"taxi_id", "trip_total", "company"}.isdisjoint(
        get_scanned_columns(plan("trips_by_hour"))
    )
    assert "fare" in get_scanned_columns(plan("trips_by_hour"))


def test_partial_deduplication_runs_before_shuffle(plan):
    _, before_shuffle = plan("cast_trip_fields").split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)
