"""Incremental loading of staging batches, numbered by ``load_no``, into stored tables."""

import logging
import time
from collections import defaultdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import literal, alias_exprs, null_safe_isin
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import prefilter_by_keys, shuffle_join
from tripmart.operators.materialize import from_records, materialize
from tripmart.plans.marts import (
    MartBuilder,
    daily_kpis,
    extend_zone_kpis,
    hourly_kpis,
    payment_kpis,
    route_taxis,
    zone_kpis,
)
from tripmart.plans.model import TripModel, refresh
from tripmart.schemas import (
    DAILY_KPIS,
    DOUBLE,
    FACT_TRIPS,
    HOURLY_KPIS,
    LONG,
    PAYMENT_KPIS,
    ROUTE_TAXIS,
    TIMESTAMP,
    ZONE_KPIS,
    TableSpec,
)
from tripmart.session import run_concurrently, scratch_folder
from tripmart.sources.inputs import read_loads, read_trips
from tripmart.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "run_log",
    {
        "load_no": LONG,
        "rows_read": LONG,
        "inserted_rows": LONG,
        "skipped_rows": LONG,
        "null_id_rows": LONG,
        "late_rows": LONG,
        "fact_rows": LONG,
        "latest_start": TIMESTAMP,
        "finished_at_utc": TIMESTAMP,
        "run_seconds": DOUBLE,
    },
    ("load_no", "finished_at_utc"),
)


def list_load_numbers(loads: DataFrame) -> list[int]:
    return sorted(row.load_no for row in loads.select("load_no").distinct().collect())


def get_first_versions(loads: DataFrame) -> DataFrame:
    """Deduplicate by ``trip_id``, keeping the earliest load's row and dropping null ids."""
    return deduplicate(loads.filter("trip_id IS NOT NULL"), ["trip_id"], ["load_no"])


def find_new_trips(loads: DataFrame, existing_trips: DataFrame) -> DataFrame:
    """Return the first version of each trip that is not in ``existing_trips``."""
    existing_ids = prefilter_by_keys(
        existing_trips.select("trip_id"), loads, ["trip_id"]
    )
    return shuffle_join(
        get_first_versions(loads), existing_ids, ["trip_id"], "left_anti"
    )


def insert_loads(fact: StoredTable, loads: DataFrame) -> tuple[int, int]:
    """Append new trips from all loads in one commit; return the inserted and skipped row counts."""
    write_metrics, input_count = run_concurrently(
        fact.spark, [lambda: fact.insert_new(loads, order=["load_no"]), loads.count]
    )
    inserted = write_metrics["rows"]
    skipped = input_count - write_metrics["rows"]
    log.info("inserted %d rows and skipped %d", inserted, skipped)
    return inserted, skipped


def insert_loads_logged(
    fact: StoredTable, loads: DataFrame, run_log: StoredTable
) -> None:
    """Insert loads in order, appending each one's counts, freshness and duration to the run log."""
    load_counts = loads.groupBy("load_no").agg(
        *alias_exprs(rows_read="count(*)", null_id_rows="count_if(trip_id IS NULL)")
    )
    max_start_df = fact.read().selectExpr("max(trip_start_timestamp)")
    batches, (latest_start,) = run_concurrently(
        fact.spark, [load_counts.collect, max_start_df.first]
    )

    run_log.create()
    for batch in sorted(batches):
        start_time = time.monotonic()
        write_metrics = fact.insert_new(
            loads.filter(f"load_no = {batch.load_no}"),
            late=f"count_if(trip_start_timestamp < {literal(latest_start)})",
            latest="max(trip_start_timestamp)",
        )
        latest_start = max(
            filter(None, [latest_start, write_metrics["latest"]]), default=None
        )
        entry = {
            **batch.asDict(),
            "inserted_rows": write_metrics["rows"],
            "skipped_rows": batch.rows_read
            - batch.null_id_rows
            - write_metrics["rows"],
            "late_rows": write_metrics["late"],
            "fact_rows": fact.snapshot().written_rows,
            "latest_start": latest_start,
            "finished_at_utc": datetime.now(UTC).replace(tzinfo=None),
            "run_seconds": time.monotonic() - start_time,
        }
        run_log.append(from_records(fact.spark, [entry], RUN_LOG.schema))


def upsert_loads(mart: StoredTable, build_mart: MartBuilder, loads: DataFrame) -> None:
    """Aggregate each load separately and upsert the result, tagged with its ``load_no``.

    A load overwrites the metrics of every key it contains, even if its data for a key is partial.
    """
    for load_no in list_load_numbers(loads):
        aggregates = build_mart(loads.filter(f"load_no = {load_no}"))
        mart.upsert(aggregates.selectExpr("*", f"{load_no} AS load_no"))


def get_pending_commits(model: TripModel, loads: DataFrame) -> list[tuple[int, str]]:
    """Return pending ``(load_no, table)`` commits in order, based on each table's checkpoint."""
    checkpoints = {
        name: table.snapshot().notes.get("load_no")
        for name, table in model.tables.items()
    }
    return [
        (load_no, name)
        for load_no in list_load_numbers(loads)
        for name, last_load_no in checkpoints.items()
        if last_load_no is None or load_no > last_load_no
    ]


def apply_loads(
    model: TripModel, loads: DataFrame, commits: list[tuple[int, str]] | None = None
) -> None:
    """Apply all pending commits, or only the given ones. Safe to rerun after an interruption.

    Tables are loaded concurrently, and each applies its loads in order.
    """
    queues = defaultdict(list)
    for load_no, name in (
        get_pending_commits(model, loads) if commits is None else commits
    ):
        queues[name].append(load_no)

    def apply_table_loads(name: str) -> None:
        for load_no in queues[name]:
            model.load_table(
                name, loads.filter(f"load_no = {load_no}"), {"load_no": load_no}
            )

    run_concurrently(model.spark, [partial(apply_table_loads, name) for name in queues])


def _create_fact_table(spark: SparkSession, data_dir: str, root: str) -> StoredTable:
    fact = StoredTable(spark, root, FACT_TRIPS)
    fact.append(read_trips(spark, data_dir))
    return fact


def fact_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after inserting new trips. Existing trips are never updated."""
    fact = _create_fact_table(spark, data_dir, scratch_folder(spark, "fact"))
    insert_loads(fact, read_loads(spark, data_dir))
    return fact.read()


def load_run_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's inserted and skipped row counts and the resulting data freshness."""
    root = scratch_folder(spark, "fact")
    run_log = StoredTable(spark, root, RUN_LOG)
    insert_loads_logged(
        _create_fact_table(spark, data_dir, root), read_loads(spark, data_dir), run_log
    )
    return run_log.read().drop("finished_at_utc", "run_seconds")


def hourly_kpis_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mart after rebuilding only the dates that received new trips."""
    root = scratch_folder(spark, "refresh")
    fact = _create_fact_table(spark, data_dir, root)
    mart = StoredTable(spark, root, HOURLY_KPIS)
    refresh(mart, fact, hourly_kpis)
    insert_loads(fact, read_loads(spark, data_dir))
    changed_dates = refresh(mart, fact, hourly_kpis)
    return mart.read().select(
        "*", *alias_exprs(date_changed=null_safe_isin("trip_date", changed_dates))
    )


def zone_kpis_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart after an incremental refresh that keeps distinct taxi counts exact."""
    trips = read_trips(spark, data_dir)
    mart = StoredTable(spark, scratch_folder(spark, "refresh"), ZONE_KPIS)
    mart.replace(zone_kpis(trips))
    new_trips = materialize(find_new_trips(read_loads(spark, data_dir), trips))
    seen_taxis = prefilter_by_keys(
        route_taxis(trips), route_taxis(new_trips), ROUTE_TAXIS.key
    ).distinct()
    mart.replace(extend_zone_kpis(mart.read(), new_trips, seen_taxis))
    return mart.read()


def _upserted_mart(
    spark: SparkSession, data_dir: str, spec: TableSpec, build_mart: MartBuilder
) -> DataFrame:
    mart = StoredTable(
        spark, scratch_folder(spark, "upsert"), spec.with_fields(load_no=LONG)
    )
    mart.upsert(
        build_mart(read_trips(spark, data_dir)).selectExpr("*", "NULL AS load_no")
    )
    upsert_loads(mart, build_mart, read_loads(spark, data_dir))
    return mart.read()


def daily_kpis_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart after upserting every load, with the load that last wrote each date."""
    return _upserted_mart(spark, data_dir, DAILY_KPIS, daily_kpis)


def payment_kpis_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mart after upserting every load, including trips with a null company."""
    return _upserted_mart(
        spark, data_dir, PAYMENT_KPIS, partial(payment_kpis, keep_null_company=True)
    )


def load_restart_after_stop_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure two commits into the last load, restart, and return per-table totals."""
    loads = read_loads(spark, data_dir)
    root = scratch_folder(spark, "model")
    model = TripModel(spark, root)
    model.create()
    num_skipped_commits = len(model.tables) - 2
    apply_loads(model, loads, get_pending_commits(model, loads)[:-num_skipped_commits])

    restarted = TripModel(spark, root)
    apply_loads(restarted, loads)
    return restarted.totals()
