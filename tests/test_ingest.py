import json
from datetime import datetime, timedelta
from urllib.parse import parse_qsl

import pytest
from pyspark.errors import PySparkException

from tests.support import create_input_df, physical_plan, record, collect_sorted_rows
from tripmart.plans.incremental import (
    CURSOR_FILE,
    TRACED_FACT_TRIPS,
    Cursor,
    IncrementalIngest,
)
from tripmart.plans.ingest import ingest_window
from tripmart.settings import REPORTING_PERIOD
from tripmart.sources import feed as feed_module
from tripmart.sources import pages
from tripmart.sources.feed import TableFeed
from tripmart.sources.paged_api import ApiFeed, PagedApiSource
from tripmart.sources.pages import PageWriteResult
from tripmart.sources.stored_table import StoredTable

START_TIMES = {
    "too early": "2025-12-02T23:59:59.999",
    "first": "2025-12-03T00:00:00",
    "tie 1": "2025-12-20T10:00:00.000",
    "tie 2": "2025-12-20T10:00:00",
    "tie 3": "2025-12-20T10:00:00.000",
    "last": "2026-01-31T23:59:59.000",
    "too late": "2026-01-31T23:59:59.5",
}
RECORDS = [record(name, start=start, fare="n/a") for name, start in START_TIMES.items()]
PAGES = {
    "page_0001.json": ["first", "tie 1"],
    "page_0002.json": ["tie 2", "tie 3"],
    "page_0003.json": ["last"],
}


def make_table_feed(spark, records) -> TableFeed:
    rows = [
        {"record_id": record_id, "published_at": datetime(2026, 2, 1), **fields}
        for record_id, fields in enumerate(records)
    ]
    return TableFeed(create_input_df(spark, "trip_feed", rows + rows[2:4]))


def make_api_feed(spark, records, broken_offset=None, late_records=()) -> ApiFeed:
    """Build a stub API feed that publishes one of ``late_records`` after each non-empty page."""
    records, pending_records = list(records), list(late_records)

    def parse_start(fields: dict) -> datetime:
        return datetime.fromisoformat(fields["trip_start_timestamp"])

    class StubSource(PagedApiSource):
        @staticmethod
        def fetch(url, timeout):
            params = dict(parse_qsl(url.partition("?")[2]))
            start, end = map(datetime.fromisoformat, params["$where"].split("'")[1::2])
            assert ">=" in params["$where"] and "<=" not in params["$where"]
            offset = int(params["$offset"])
            if offset == broken_offset:
                return '{"error": true}'
            matches = sorted(
                (r for r in records if start <= parse_start(r) < end), key=parse_start
            )
            page = matches[offset : offset + int(params["$limit"])]
            if page and pending_records:
                records.append(pending_records.pop())
            return json.dumps(page)

    # Placeholder URL; the stub never makes a request.
    return ApiFeed(
        spark, "https://source.invalid/trips.json", connections=4, source=StubSource
    )


def landed(landing_dir) -> dict[str, list[dict]]:
    paths = sorted(
        landing_dir.glob("[!.]*"), key=lambda path: int(path.stem.removeprefix("page_"))
    )
    return {path.name: json.loads(path.read_text()) for path in paths}


def landed_ids(landing_dir) -> dict[str, list[str]]:
    return {
        name: [r["trip_id"] for r in page] for name, page in landed(landing_dir).items()
    }


def test_ingest_window_writes_raw_records_to_numbered_pages(
    spark, tmp_path, either_route
):
    result = ingest_window(make_table_feed(spark, RECORDS), str(tmp_path), page_size=2)

    assert result == PageWriteResult(pages=3, records=5)
    assert landed_ids(tmp_path) == PAGES
    assert landed(tmp_path)["page_0001.json"][0].items() >= RECORDS[1].items()


def test_shuffles_once_and_reshuffles_only_pages_spanning_partitions(
    spark, cluster_routes, monkeypatch
):
    captured_plans = []
    original_materialize = feed_module.materialize

    def materialize_spy(df):
        captured_plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(feed_module, "materialize", materialize_spy)
    feed = make_table_feed(spark, [record(str(i)) for i in range(500)])

    page_chunks = feed.pages(REPORTING_PERIOD.start, REPORTING_PERIOD.end, page_size=7)

    assert [plan.count("Exchange") for plan in captured_plans] == [1]
    _, reshuffle_plan = physical_plan(page_chunks).split("Exchange")
    assert "Filter" in reshuffle_plan and "Join" not in reshuffle_plan
    page_partitions = set(
        page_chunks.selectExpr("page_no", "spark_partition_id()").collect()
    )
    assert sorted(page_no for page_no, _ in page_partitions) == list(range(1, 73))


def test_download_paginates_each_day_separately_in_chronological_order(spark, tmp_path):
    result = ingest_window(make_api_feed(spark, RECORDS), str(tmp_path), page_size=2)

    assert result == PageWriteResult(pages=4, records=5)
    assert [*landed_ids(tmp_path).values()] == [
        ["first"],
        ["tie 1", "tie 2"],
        ["tie 3"],
        ["last"],
    ]
    assert landed(tmp_path)["page_0001.json"] == [RECORDS[1]]


def test_late_arrivals_during_download_do_not_drop_existing_records(spark, tmp_path):
    existing_records = [
        record(f"held {hour}", start=f"2025-12-20T{hour}:00:00")
        for hour in range(10, 19)
    ]
    late_records = [record(f"late {i}", start="2025-12-20T00:00:00") for i in range(3)]

    ingest_window(
        make_api_feed(spark, existing_records, late_records=late_records),
        str(tmp_path),
        page_size=2,
    )

    ids = [trip_id for page in landed_ids(tmp_path).values() for trip_id in page]
    assert set(ids) == {fields["trip_id"] for fields in existing_records}
    assert len(ids) == len(existing_records) + len(late_records)


@pytest.mark.parametrize(
    "arrow_schemes", [pages._ARROW_SCHEMES, {}], ids=["tasks", "renaming"]
)
def test_rerun_overwrites_pages_by_number(spark, tmp_path, monkeypatch, arrow_schemes):
    monkeypatch.setattr(pages, "_ARROW_SCHEMES", arrow_schemes)
    for name in ("page_0001.json", "page_0009.json"):
        (tmp_path / name).write_text(json.dumps([record("earlier download")]))

    ingest_window(make_table_feed(spark, RECORDS), str(tmp_path), page_size=2)

    assert landed_ids(tmp_path) == {**PAGES, "page_0009.json": ["earlier download"]}


def test_source_error_aborts_the_run(spark, tmp_path):
    with pytest.raises(PySparkException, match="SourceError"):
        ingest_window(
            make_api_feed(spark, RECORDS, broken_offset=2), str(tmp_path), page_size=2
        )


def test_retry_of_interrupted_incremental_run_is_idempotent(
    spark, tmp_path, monkeypatch
):
    fact_table = StoredTable(spark, str(tmp_path), TRACED_FACT_TRIPS)
    ingest = IncrementalIngest(fact_table, str(tmp_path), lookback=timedelta(days=14))
    feed = make_api_feed(spark, RECORDS)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Cursor, "advance", raise_interrupted)
        ingest.run(feed)
    assert not (tmp_path / CURSOR_FILE).exists()

    run = ingest.run(feed)

    assert (run.run_no, run.fetched_records, run.inserted_trips, run.stored_trips) == (
        1,
        5,
        0,
        5,
    )
    assert (
        json.loads((tmp_path / CURSOR_FILE).read_text())["cursor"]
        == "2026-01-31T23:59:59"
    )
    assert len(collect_sorted_rows(fact_table.read(), "trip_id")) == 5
