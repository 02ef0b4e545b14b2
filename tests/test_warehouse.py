"""Tests for the warehouse model, its pipeline jobs and the CLI."""

import json
from datetime import date, datetime

import pytest

from tests.support import (
    create_input_df,
    record,
    collect_sorted_rows,
    staged,
    write_inputs,
)
from tripmart.cli import main
from tripmart.limits import SMALL_TABLE_ROWS
from tripmart.plans.backfill import backfill
from tripmart.plans.end_to_end import Warehouse
from tripmart.sources.feed import TableFeed


def published(*records) -> list[dict]:
    return [
        {**fields, "record_id": record_id, "published_at": datetime(2026, 2, 1)}
        for record_id, fields in enumerate(records)
    ]


def write_feed_dir(directory, *records) -> str:
    directory.mkdir()
    return write_inputs(directory, trip_feed=published(*records))


def read_csv_files(directory) -> dict[str, str]:
    return {path.stem: path.read_text() for path in directory.rglob("*.csv")}


def test_incremental_update_continues_past_initial_load_period(
    spark, tmp_path, monkeypatch
):
    def create_warehouse(*records) -> Warehouse:
        feed = TableFeed(create_input_df(spark, "trip_feed", published(*records)))
        return Warehouse(spark, str(tmp_path), feed)

    def raise_interrupted(*_):
        raise InterruptedError

    initial_record = record("first", start="2026-01-20T09:00:00")
    create_warehouse(initial_record).run()
    start_times = {
        "behind the lookback": "2026-01-06T08:59:59",
        "in the lookback": "2026-01-06T09:00:00",
        "next month": "2026-02-25T00:00:00",
        "in the future": "2036-01-01T00:00:00",
    }
    warehouse = create_warehouse(
        initial_record,
        *(record(trip_id, start=start) for trip_id, start in start_times.items()),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "export", raise_interrupted)
        warehouse.update(datetime(2026, 3, 1))

    update = warehouse.update(datetime(2026, 3, 1))

    assert (update.staging.records, update.inserted_trips) == (3, 0)
    assert (update.cursor.runs, update.cursor.latest_start) == (
        2,
        datetime(2026, 2, 25),
    )
    stored_ids = collect_sorted_rows(warehouse.model.fact.read(), "trip_id")
    assert stored_ids == [("first",), ("in the lookback",), ("next month",)]
    assert update.exports["daily_kpis"].rows == 3


def test_update_with_empty_source_is_noop(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), TableFeed(create_input_df(spark, "trip_feed", []))
    )

    update = warehouse.update()

    assert (update.staging.records, update.exports["daily_kpis"].rows) == (0, 0)
    assert update.cursor.latest_start == datetime(2025, 12, 3)
    assert warehouse.backfill().isEmpty()


def test_refetched_page_is_loaded_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    complete_body = json.dumps([record("b")])
    # The last two bodies (truncated and empty) simulate failed downloads.
    for page_number, body in enumerate(
        [json.dumps([record("a")]), complete_body[:-9], ""], start=1
    ):
        (raw_dir / f"page_000{page_number}.json").write_text(body)

    assert warehouse.load_new_pages() == 3
    assert collect_sorted_rows(warehouse.unreadable.read()) == [(2,), (3,)]

    (raw_dir / "page_0002.json").write_text(complete_body)
    assert [warehouse.load_new_pages(), warehouse.load_new_pages()] == [1, 0]
    assert collect_sorted_rows(warehouse.unreadable.read()) == [(3,)]
    assert collect_sorted_rows(warehouse.model.fact.read(), "trip_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(
        warehouse.model.marts["daily_kpis"].read(), "total_trips"
    ) == [(2,)]


def test_stage_failure_aborts_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="staging"):
        Warehouse(spark, str(tmp_path)).run(["export", "load", "schema"])
    assert [path.name for path in tmp_path.iterdir()] == ["model"]


@pytest.mark.parametrize(
    ("stage", "complaint"), [("update", "unknown stages"), ("ingest", "needs a feed")]
)
def test_invalid_run_is_rejected_before_any_writes(spark, tmp_path, stage, complaint):
    with pytest.raises(ValueError, match=complaint):
        Warehouse(spark, str(tmp_path)).run(["schema", stage])
    assert not any(tmp_path.iterdir())


def test_cli_lists_queries_and_saves_results(spark, sample, tmp_path, capsys):
    main(["list"])
    assert "trips_by_weekday" in capsys.readouterr().out
    main(
        [
            "query",
            "trips_by_weekday",
            "--data",
            sample,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7
