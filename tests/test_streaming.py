"""Test that streaming results are independent of batch boundaries and batch retries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial, reduce
from threading import local

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_same_table,
    create_input_df,
    physical_plan,
    record,
    collect_sorted_rows,
    run_sql,
    trip,
)
from tripmart import catalog
from tripmart.limits import SHUFFLE_PARTITIONS
from tripmart.schemas import FACT_TRIPS, PAYMENT_KPIS
from tripmart.session import override_conf
from tripmart.sources.inputs import from_typed
from tripmart.sources.stored_table import StoredTable
from tripmart.streaming import runner
from tripmart.streaming.corrections import PAYMENT_LEDGER, track_payments
from tripmart.streaming.dispatch import TAXI_STATE, taxi_state, upsert_changes
from tripmart.streaming.loading import (
    HOURLY_ACTIVITY,
    HOURLY_TRIPS,
    append_new_trips,
    track_hourly_activity,
)
from tripmart.streaming.monitoring import BACKFILL, RECORD_FAULTS, collect_late_records

STREAMING_QUERIES = [name for name in catalog.queries() if name.startswith("stream_")]


@pytest.fixture
def table(spark, tmp_path):
    return partial(StoredTable, spark, str(tmp_path))


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    """Run a job on the given batches, restarting from its checkpoint after an interruption."""
    original_catch_up = runner.catch_up

    def catch_up_with_restart(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException as error:
            assert "InterruptedError" in str(error)
            original_catch_up(*args)

    def run_stream(job, input_name: str, *batches: list[dict]) -> None:
        first_df, *other_dfs = (
            create_input_df(spark, input_name, rows).selectExpr(
                "*", f"{batch_id} AS batch"
            )
            for batch_id, rows in enumerate(batches)
        )
        input_df = reduce(DataFrame.union, other_dfs, first_df)
        runner.replay(
            input_df, "batch", job, str(tmp_path), deliveries=sum(map(len, batches))
        )

    monkeypatch.setattr(runner, "catch_up", catch_up_with_restart)
    return run_stream


@pytest.fixture
def second_batch_repeats(monkeypatch):
    """Force a retry by failing after the second batch is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_ids = []

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise InterruptedError

        return original_foreach_batch(writer, write_then_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
    yield
    assert batch_ids[:3] == [0, 1, 1]


def test_append_is_idempotent_on_batch_retry(stream, table, second_batch_repeats):
    fact = table(FACT_TRIPS)
    stream(
        partial(append_new_trips, table=fact),
        "trip_loads",
        [trip("a", tips=1, load_no=1), trip(None, load_no=1)],
        [
            trip("a", tips=2, load_no=2),
            trip("b", tips=3, load_no=2),
            trip("b", tips=4, load_no=3),
        ],
    )
    assert collect_sorted_rows(fact.read(), "trip_id", "tips") == [("a", 1), ("b", 3)]


def test_correction_retracts_from_previous_group_exactly_once(
    stream, table, second_batch_repeats
):
    mart = table(PAYMENT_KPIS)
    stream(
        partial(track_payments, ledger=table(PAYMENT_LEDGER), mart=mart),
        "trip_feed",
        [record("a", record_id=1), record("b", record_id=5, fare="-1")],
        [
            record("a", record_id=6, start="2025-12-09T10:00:00"),
            record("b", record_id=2),
        ],
    )
    assert collect_sorted_rows(mart.read()) == [
        (date(2025, 12, 9), "Cash", "Company 1", 1, 13, 2, 10)
    ]


def test_taxi_state_handles_out_of_order_trips_and_retries(
    stream, table, second_batch_repeats
):
    state = table(TAXI_STATE)
    stream(
        lambda trips_df: upsert_changes(taxi_state(from_typed(trips_df)), state),
        "trips",
        [trip("late", start="2025-12-05 10:00", dropoff=None)],
        [trip("early", start="2025-12-04 10:00"), trip("outlier", fare=-1)],
    )
    first_start = datetime(2025, 12, 4, 10)
    last_start = datetime(2025, 12, 5, 10)
    assert collect_sorted_rows(state.read()) == [
        ("cab1", 2, 26, first_start, "late", last_start, None)
    ]


def test_small_replay_limits_state_partitions(spark, stream, table, tmp_path):
    def job(trips_df):
        return upsert_changes(taxi_state(from_typed(trips_df)), table(TAXI_STATE))

    with override_conf(spark, {SHUFFLE_PARTITIONS: 2_000}):
        stream(job, "trips", [trip()])
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "2000"
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_cursor_handles_publish_time_split_across_batches(
    stream, table, second_batch_repeats
):
    def make_feed_record(record_id: int, publish_day: int, start_date: str) -> dict:
        published_at = datetime(2026, 2, publish_day)
        return record(
            record_id=record_id,
            published_at=published_at,
            start=f"{start_date}T00:00:00",
        )

    backfill = table(BACKFILL)
    stream(
        partial(collect_late_records, backfill=backfill),
        "trip_feed",
        [
            make_feed_record(1, 1, "2026-01-10"),
            make_feed_record(2, 1, "2036-01-01"),
            make_feed_record(3, 2, "2026-01-30"),
        ],
        [
            make_feed_record(4, 2, "2026-01-01"),
            make_feed_record(5, 2, "2025-12-26"),
            make_feed_record(6, 3, "2026-01-01"),
        ],
    )
    assert collect_sorted_rows(
        backfill.read(), "record_id", "cursor_at", "company"
    ) == [
        (5, datetime(2026, 1, 10), "Company 1"),
        (6, datetime(2026, 1, 30), "Company 1"),
    ]


def test_mart_recovers_from_failure_between_commits(stream, table, monkeypatch):
    seen_trips = table(HOURLY_TRIPS)
    mart = table(HOURLY_ACTIVITY)
    original_replace_dates = mart.replace_dates
    attempts = []

    def fail_on_second_attempt(*args):
        attempts.append(args)
        if len(attempts) == 2:
            raise InterruptedError
        return original_replace_dates(*args)

    monkeypatch.setattr(mart, "replace_dates", fail_on_second_attempt)
    stream(
        partial(track_hourly_activity, seen=seen_trips, mart=mart),
        "trip_feed",
        [record("a", record_id=1)],
        [record("a", record_id=2, trip_total="99"), record("b", record_id=3)],
    )
    assert len(attempts) == 3
    assert collect_sorted_rows(
        mart.read(), "total_trips", "active_taxis", "total_revenue"
    ) == [(2, 1, 26)]


def test_monitor_lookup_prunes_partitions_to_batch_dates(spark, table, cluster_routes):
    def create_faults_df(days: range) -> DataFrame:
        df = spark.range(days.start, days.stop).selectExpr(
            "id", "date'2026-02-01' + int(id)"
        )
        return df.toDF("record_id", "published_date").to(RECORD_FAULTS.schema)

    faults_table = table(RECORD_FAULTS)
    faults_table.insert_new(create_faults_df(range(5)))
    plan = physical_plan(faults_table.look_up(create_faults_df(range(4, 6))))
    assert "PartitionFilters: [isnotnull(published_date" in plan
    assert faults_table.insert_new(create_faults_df(range(4, 6)))["rows"] == 1


@pytest.fixture(scope="module")
def resumed(spark, sample, tmp_path_factory):
    """Run each streaming query with restarts after its first delivery and just before its last."""
    original_catch_up = runner.catch_up
    thread_state = local()
    base_dir = tmp_path_factory.mktemp("resumed")

    def catch_up_with_interruptions(*args):
        step = next(thread_state.steps)
        if step != "stop before":
            original_catch_up(*args)
        if step != "go":
            raise InterruptedError

    def run_with_restarts(name: str):
        thread_state.root = str(base_dir / name)
        thread_state.steps = iter(["stop after", "go", "go", "stop before", "go"])
        for _ in range(2):
            with pytest.raises(InterruptedError):
                catalog.queries()[name](spark, sample)
        return catalog.queries()[name](spark, sample).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(runner, "catch_up", catch_up_with_interruptions)
        for name in STREAMING_QUERIES:
            module = catalog.queries()[name].__module__
            patch.setattr(f"{module}.scratch_folder", lambda *_: thread_state.root)
        return {
            name: pool.submit(run_with_restarts, name) for name in STREAMING_QUERIES
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_resumed_stream_matches_reference_sql(resumed, sample, name):
    assert_same_table(
        resumed[name].result(), run_sql(catalog.resolve_definition(name), sample)
    )
