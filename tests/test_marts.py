from datetime import date

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, staged, trip
from tripmart.limits import SMALL_TABLE_ROWS
from tripmart.plans.marts import (
    MARTS,
    daily_kpis,
    hourly_kpis,
    payment_kpis,
    roll_up,
    zone_coords,
    zone_kpis,
)
from tripmart.sources.inputs import read_trips

DAY = date(2025, 12, 3)


@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_declared_schema(spark, name):
    mart = MARTS[name]
    expected_dtypes = [
        (field, data_type.simpleString())
        for field, data_type in mart.spec.fields.items()
    ]
    assert mart.build(staged(spark)).dtypes == expected_dtypes


def test_daily_kpis_sum_null_fares_to_zero_and_omit_outlier_only_days(spark):
    trips = staged(
        spark,
        trip("a", fare=None),
        trip("b", trip_miles=101, taxi_id="cab2"),
        trip("c", start="2025-12-04 08:00", fare=-1),
    )
    columns = (
        "trip_date",
        "total_trips",
        "active_taxis",
        "total_fare",
        "outlier_count",
    )
    assert collect_sorted_rows(daily_kpis(trips), *columns) == [(DAY, 1, 1, 0, 1)]


@pytest.mark.parametrize(
    ("miles", "total"), [((0.1, 0.2), 0.3), ((1e-9, None), 1e-9), ((-1e308, 5), -1e308)]
)
def test_distances_sum_without_floating_point_error(spark, miles, total):
    trips = staged(spark, *(trip(trip_miles=value) for value in miles))
    assert collect_sorted_rows(zone_kpis(trips), "total_trip_miles") == [(total,)]


def test_trip_with_null_start_and_pickup_counts_only_in_zone_mart(spark):
    trips = staged(spark, trip(start=None, pickup=None))
    assert [row[:3] for row in collect_sorted_rows(zone_kpis(trips))] == [(-1, 32, 1)]
    assert all(
        build(trips).isEmpty() for build in (daily_kpis, hourly_kpis, payment_kpis)
    )


def test_zone_coords_include_outliers_and_exclude_incomplete_coordinates(spark):
    trips = staged(
        spark,
        trip("a", fare=-1, dropoff=None),
        trip(
            "b",
            pickup_centroid_latitude=None,
            pickup_centroid_longitude=0,
            dropoff=None,
        ),
    )
    assert collect_sorted_rows(zone_coords(trips)) == [(8, 41.9, -87.63)]


def test_payment_kpis_exclude_null_company_unless_requested(spark):
    trips = staged(spark, trip("a", company=None), trip("b", company=""))
    assert collect_sorted_rows(payment_kpis(trips), "company", "total_trips") == [
        ("", 1)
    ]
    assert collect_sorted_rows(
        payment_kpis(trips, keep_null_company=True), "total_trips"
    ) == [(2,)]


def test_hourly_kpis_roll_up_to_daily_totals(spark, awkward):
    trips = read_trips(spark, awkward)
    assert_same_rows(
        *(roll_up(build(trips), "trip_date") for build in (hourly_kpis, daily_kpis))
    )
