"""Test shifts, overlaps, version history, merges and page audits against hand-computed results."""

import json
from datetime import datetime

from tests.support import record, collect_sorted_rows, trip, write_inputs
from tripmart.analytics.fleet import taxi_shifts_query
from tripmart.plans.corrections import fact_merge_corrections_query
from tripmart.quality.feed import trip_version_history_query
from tripmart.quality.pages import raw_page_audit_query
from tripmart.quality.stored_trips import overlapping_trips_query


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 12, 3 + hour // 24, hour % 24, minute)


def test_four_hour_gap_after_latest_trip_end_starts_new_shift(
    spark, folder_of, either_route
):
    data_dir = folder_of(
        trip("long", start=at(6), end=at(9)),
        trip("within the long one", start=at(7), end=at(7, 15)),
        trip("a minute short of a break", start=at(12, 59), end=None),
        trip("outlier in the break", start=at(15), end=at(16), fare=-1),
        trip("after exactly four hours", start=at(16, 59), end=at(21)),
        trip("past midnight", start=at(24, 30), end=at(25), trip_total=None),
        trip("other taxi", taxi_id="cab1 ", start=at(15), end=at(16)),
        trip("no taxi", taxi_id=None),
    )
    assert collect_sorted_rows(taxi_shifts_query(spark, data_dir)) == [
        ("cab1", at(6), at(12, 59), 3, 39, 2700),
        ("cab1", at(16, 59), at(25), 2, 13, 1800),
        ("cab1 ", at(15), at(16), 1, 13, 900),
    ]


def test_identical_intervals_overlap_but_adjacent_intervals_do_not(
    spark, folder_of, either_route
):
    data_dir = folder_of(
        trip("a", start=at(8), end=at(9)),
        trip("b", start=at(8), end=at(9), fare=-1),
        trip("c", start=at(9), end=at(10)),
        trip("d", start=at(8, 45), end=at(9, 15)),
        trip("touches", start=at(10), end=at(11)),
        trip("takes no time", start=at(8, 30)),
        trip("other taxi", taxi_id="cab2", start=at(8), end=at(9)),
    )
    overlaps = collect_sorted_rows(
        overlapping_trips_query(spark, data_dir), "trip_id", "overlap_count"
    )
    assert overlaps == [("a", 2), ("b", 2), ("c", 1), ("d", 3)]


def test_any_raw_value_change_creates_new_version(spark, tmp_path, either_route):
    fares = ["12", "12", "12.0", None, None, "12"]
    feed = [
        record("a", record_id=10 * i, published_at=at(i), fare=fare)
        for i, fare in enumerate(fares)
    ]
    null_id_record = record(None, record_id=5, published_at=at(0))
    data_dir = write_inputs(tmp_path, trip_feed=[*feed, feed[0], null_id_record])

    columns = (
        "version_no",
        "record_id",
        "valid_from",
        "valid_to",
        "record_count",
        "fare",
    )
    assert collect_sorted_rows(
        trip_version_history_query(spark, data_dir), *columns
    ) == [
        (1, 0, at(0), at(2), 2, "12"),
        (2, 20, at(2), at(3), 1, "12.0"),
        (3, 30, at(3), at(5), 2, None),
        (4, 50, at(5), None, 1, "12"),
    ]


def test_merge_upserts_entire_row_from_latest_load(spark, tmp_path, either_route):
    data_dir = write_inputs(
        tmp_path,
        trips=[
            trip(trip_id)
            for trip_id in ("blanked", "changed back", "left alone", "moved")
        ],
        trip_loads=[
            trip("blanked", tips=None, load_no=1),
            trip("changed back", tips=5, load_no=1),
            trip("changed back", load_no=2),
            trip("moved", start="2025-12-09 10:00", load_no=2),
            trip("new", tips=3, load_no=1),
            trip("new", tips=4, load_no=2),
            trip(None, load_no=2),
        ],
    )
    merged = fact_merge_corrections_query(spark, data_dir)
    assert collect_sorted_rows(
        merged, "trip_id", "tips", "load_no", "merge_action"
    ) == [
        ("blanked", None, 1, "updated"),
        ("changed back", 2, 2, "unchanged"),
        ("left alone", 2, None, "unchanged"),
        ("moved", 2, 2, "updated"),
        ("new", 4, 2, "inserted"),
    ]


def test_audit_attributes_trip_to_first_page_containing_it(spark, tmp_path):
    bodies = [
        json.dumps(
            [record("a"), record("a", start="2025-12-03T09:00:00"), record(None)]
        ),
        json.dumps([record("a"), record("b", start="n/a")]),
        "[]",
        '{"error": true}',
    ]
    pages = [{"page_no": page_no, "body": body} for page_no, body in enumerate(bodies)]
    audit = raw_page_audit_query(spark, write_inputs(tmp_path, raw_pages=pages))
    assert collect_sorted_rows(audit.drop("body_bytes")) == [
        (0, True, 3, 1, 1, at(8, 15), at(9)),
        (1, True, 2, 0, 1, at(8, 15), at(8, 15)),
        (2, True, 0, 0, 0, None, None),
        (3, False, 0, 0, 0, None, None),
    ]
