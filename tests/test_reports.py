"""Test dashboard metrics against manually calculated values for a small dataset."""

from datetime import date

import pytest
from pytest import approx

from tests.support import collect_sorted_rows, trip, write_inputs
from tripmart import catalog

WEDNESDAY = date(2025, 12, 3)
THURSDAY = date(2025, 12, 4)
SUNDAY = date(2026, 2, 1)

NULL_AMOUNTS = {
    "fare": None,
    "tips": None,
    "tolls": None,
    "extras": None,
    "trip_total": None,
}
CARD_PAYMENT = {
    "payment_type": "Card",
    "fare": 20,
    "tips": 6,
    "extras": 0,
    "trip_total": 26,
}

# Trip defaults: taxi cab1, Company 1, Wednesday at 8:15, area 8 to 32, 900 seconds, 4 miles,
# paid in cash (fare 10, tips 2, extras 1, total 13).
TRIPS = [
    trip("usual"),
    trip(
        "at the limits", taxi_id="cab2", trip_seconds=10_800, trip_miles=100, pickup=32
    ),
    trip(
        "by card",
        start="2025-12-03 00:00",
        company="Company 2",
        pickup=None,
        dropoff=8,
        **CARD_PAYMENT,
    ),
    trip("outlier", taxi_id="cab3", trip_seconds=10_801, pickup_centroid_latitude=42.4),
    trip(
        "unpaid",
        start="2025-12-04 08:00",
        taxi_id=None,
        company="",
        dropoff=None,
        **NULL_AMOUNTS,
    ),
    trip("after the period", start="2026-02-01 00:00", taxi_id="cab4", company=None),
    trip("undated", start=None, taxi_id="cab5", pickup=32, dropoff=5),
]

EXPECTED = {
    "scorecards": [(52, 4, approx(40 / 3), 3, 13_500, 10, 20.0)],
    "daily_trend": [
        (WEDNESDAY, 52, approx(40 / 3), 2),
        (THURSDAY, 0, None, 0),
        (SUNDAY, 13, 10, 1),
    ],
    "revenue_components": [
        (WEDNESDAY, "extras", 2, 2 / 52),
        (WEDNESDAY, "fare", 40, 40 / 52),
        (WEDNESDAY, "tips", 10, 10 / 52),
        (WEDNESDAY, "tolls", 0, 0),
        *(
            (THURSDAY, component, 0, None)
            for component in ("extras", "fare", "tips", "tolls")
        ),
        (SUNDAY, "extras", 1, 1 / 13),
        (SUNDAY, "fare", 10, 10 / 13),
        (SUNDAY, "tips", 2, 2 / 13),
        (SUNDAY, "tolls", 0, 0),
    ],
    # Daily revenue is (52, 0, 13) and active taxis (2, 0, 1). The other three metrics all
    # follow (high, low, low) with equal lows, so they have the same correlation.
    "revenue_correlation": [
        ("active_taxis", 3, approx((12 / 13) ** 0.5)),
        ("total_trip_miles", 3, approx(7 / 52**0.5)),
        ("total_trip_seconds", 3, approx(7 / 52**0.5)),
        ("total_trips", 3, approx(7 / 52**0.5)),
    ],
    "trips_by_hour": [(0, 2), (8, 3)],
    "trips_by_weekday": [(2, 3), (3, 1), (6, 1)],
    "hour_weekday_heatmap": [
        (0, 0, 0, 0.2, 0, 0, 0, 0.2),
        *((hour, *[0] * 7) for hour in range(1, 8)),
        (8, 0, 0, 0.4, 0.2, 0, 0, 0),
        *((hour, *[0] * 7) for hour in range(9, 24)),
    ],
    "payment_mix": [("Card", 1, 26, 0.25, 0.5), ("Cash", 3, 26, 0.75, 0.5)],
    "company_market_share": [
        ("", 1, 0, 0, 3),
        ("Company 1", 2, 26, 0.5, 1),
        ("Company 2", 1, 26, 0.5, 1),
    ],
    "payment_mix_by_company": [
        ("", "Cash", 1, 1, 1),
        ("Company 1", "Cash", 2, 2, 1),
        ("Company 2", "Card", 1, 1, 1),
    ],
    "revenue_by_pickup_zone": [(-1, 26, 1), (8, 13, 2), (32, 13, 2)],
    "trips_by_dropoff_zone": [(-1, 1, 2), (8, 1, 2), (32, 2, 1)],
    # Pickups are at (41.90, -87.63), except the outlier at latitude 42.4.
    # Dropoffs are at (41.88, -87.62).
    "zone_map": [
        ("dropoff", -1, 1, 0, None, None),
        ("dropoff", 5, 1, 13, 41.88, -87.62),
        ("dropoff", 8, 1, 26, approx(41.996), approx(-87.628)),
        ("dropoff", 32, 3, 39, approx(251.32 / 6), approx(-525.74 / 6)),
        ("pickup", -1, 1, 26, None, None),
        ("pickup", 8, 3, 26, approx(41.996), approx(-87.628)),
        ("pickup", 32, 2, 26, approx(251.32 / 6), approx(-525.74 / 6)),
    ],
    "zone_net_flow": [
        (-1, 1, 1, 0, 26, 26),
        (5, 0, 1, -1, 0, None),
        (8, 3, 1, 2, 26, 26 / 3),
        (32, 2, 3, -1, 26, 13),
    ],
}

EXPECTED_WITH_NULL_AMOUNTS = {
    "scorecards": [(0, 1, None, 1, 900, 0, 0)],
    "payment_mix": [("Cash", 1, 0, 1, None)],
    "company_market_share": [("Company 1", 1, 0, None, 1)],
}

EXPECTED_WITHOUT_TRIPS = {
    "scorecards": [(0, 0, None, 0, 0, 0, None)],
    "hour_weekday_heatmap": [(hour, *[0] * 7) for hour in range(24)],
    "revenue_correlation": [
        (name, 0, None) for name, _, _ in EXPECTED["revenue_correlation"]
    ],
}


@pytest.fixture(scope="module")
def few_trips(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("few"), trips=TRIPS)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, few_trips, name):
    assert (
        collect_sorted_rows(catalog.queries()[name](spark, few_trips)) == EXPECTED[name]
    )


@pytest.mark.parametrize("name", EXPECTED_WITH_NULL_AMOUNTS)
def test_zero_totals_give_null_shares(spark, folder_of, name):
    result = catalog.queries()[name](spark, folder_of(trip(**NULL_AMOUNTS)))
    assert collect_sorted_rows(result) == EXPECTED_WITH_NULL_AMOUNTS[name]


@pytest.mark.parametrize("name", EXPECTED_WITHOUT_TRIPS)
def test_fixed_layout_reports_return_default_rows_for_empty_input(
    spark, folder_of, name
):
    assert (
        collect_sorted_rows(catalog.queries()[name](spark, folder_of()))
        == EXPECTED_WITHOUT_TRIPS[name]
    )


def test_payment_shares_sum_to_one_per_company(spark, folder_of):
    data_dir = folder_of(
        trip("a"), trip("b"), trip("c"), trip("d", payment_type="cash")
    )
    result = catalog.queries()["payment_mix_by_company"](spark, data_dir)
    assert collect_sorted_rows(result) == [
        ("Company 1", "Cash", 3, 4, 0.75),
        ("Company 1", "cash", 1, 4, 0.25),
    ]
