"""Test that the daily job shuffles records once and ingests and stages the same at any scale."""

from datetime import datetime

import pytest

from tests.support import record, collect_sorted_rows, write_inputs
from tests.volume import (
    ALL_TRIPS_BYTES,
    TAXIS,
    TRIPS,
    measure_shuffle_bytes,
    make_wide_trips,
)
from tripmart.limits import LARGE_DATA_BYTES
from tripmart.plans.end_to_end import Warehouse
from tripmart.plans.ingest import ingest_window
from tripmart.plans.staging import stage_raw_pages_query
from tripmart.session import override_conf
from tripmart.sources.feed import TableFeed
from tripmart.sources.inputs import read_feed


def test_update_shuffles_full_records_only_once(spark, tmp_path, bulky_routes):
    records = [
        *make_wide_trips(record),
        record("t0", start="2025-12-04T00:00:00", record_id=TRIPS),
    ]
    feed = TableFeed(read_feed(spark, write_inputs(tmp_path, trip_feed=records)))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), feed, page_size=600)
    updates = []

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: updates.append(warehouse.update(datetime(2026, 2, 1)))
    )

    assert shuffle_bytes < 1.5 * ALL_TRIPS_BYTES
    assert (updates[0].staging.duplicates_removed, updates[0].inserted_trips) == (
        1,
        TRIPS,
    )
    daily_rows = collect_sorted_rows(
        warehouse.model.marts["daily_kpis"].read(), "total_trips", "active_taxis"
    )
    assert daily_rows == [(136, TAXIS), *[(288, TAXIS)] * 3]


@pytest.mark.parametrize(
    ("count", "page_size", "pages"), [(60, 1, 60), (60, 7, 9), (0, 7, 0)]
)
def test_pages_match_on_small_and_large_data_paths(
    spark, tmp_path, count, page_size, pages
):
    records = [
        record(str(n), start=f"2025-12-03T0{n % 3}:0{n % 2}:00", record_id=n or None)
        for n in range(count)
    ]
    feed = TableFeed(
        read_feed(spark, write_inputs(tmp_path, trip_feed=records + records[:9]))
    )
    pages_by_run = []
    for threshold in (0, LARGE_DATA_BYTES.default):
        with override_conf(spark, {LARGE_DATA_BYTES.setting: threshold}):
            ingest_window(feed, str(tmp_path / str(threshold)), page_size=page_size)
        pages_by_run.append(
            {
                page.name: page.read_text()
                for page in tmp_path.glob(f"{threshold}/page_*")
            }
        )

    assert pages_by_run[0] == pages_by_run[1]
    assert len(pages_by_run[0]) == pages


def test_staging_matches_on_small_and_large_data_paths(spark, awkward):
    expected = collect_sorted_rows(stage_raw_pages_query(spark, awkward))
    with override_conf(spark, {LARGE_DATA_BYTES.setting: 0}):
        assert collect_sorted_rows(stage_raw_pages_query(spark, awkward)) == expected
