"""Streaming jobs that append trips to stored tables and refresh the downstream marts.

Trips are deduplicated against the target table itself. A state store would have to retain every
ID indefinitely, since a duplicate can arrive arbitrarily late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.dates import floor_time
from tripmart.functions.measures import metrics
from tripmart.functions.sql import alias_exprs
from tripmart.functions.trips import IS_CLEAN, CORE_FIELDS
from tripmart.plans.loads import find_new_trips
from tripmart.plans.model import TripModel, refresh
from tripmart.plans.staging import UNREADABLE_PAGES, stage_pages
from tripmart.schemas import DATE, FACT_TRIPS, LONG, MONEY_TOTAL, TIMESTAMP, TableSpec
from tripmart.session import scratch_folder
from tripmart.sources.inputs import (
    from_text,
    from_typed,
    read_feed,
    read_input,
    read_page_archive,
    read_trips,
)
from tripmart.sources.stored_table import StoredTable
from tripmart.streaming.runner import replay

HOURLY_TRIPS = FACT_TRIPS.narrowed(
    "hourly_trips", "taxi_id", "trip_start_timestamp", "trip_total", "is_outlier"
)

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "trip_date": DATE,
        "hour_start": TIMESTAMP,
        "total_trips": LONG,
        "active_taxis": LONG,
        "total_revenue": MONEY_TOTAL,
    },
    ("hour_start",),
    "trip_date",
    calendar_sized=True,
)


def load_pages(
    pages: DataFrame, model: TripModel, unreadable: StoredTable
) -> DataStreamWriter:
    """Stage incoming pages, append their new trips and refresh all five marts."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        stage_pages(batch_df, model.fact.insert_new, unreadable)
        model.refresh_marts()

    return pages.writeStream.foreachBatch(load_batch)


def append_new_trips(
    loads: DataFrame, table: StoredTable, history: DataFrame | None = None
) -> DataStreamWriter:
    """Deduplicate and append trips from incoming loads, skipping any already in ``history``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        trips = batch_df if history is None else find_new_trips(batch_df, history)
        table.insert_new(from_typed(trips), order=["load_no"])

    return loads.writeStream.foreachBatch(append_batch)


def hourly_activity(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips into hourly trip counts, active taxi counts and revenue."""
    return (
        trips.filter(f"{IS_CLEAN} AND trip_date IS NOT NULL")
        .groupBy(
            "trip_date", *alias_exprs(hour_start=floor_time("trip_start_timestamp", 60))
        )
        .agg(*alias_exprs(**metrics("total_trips", "active_taxis", "total_revenue")))
    )


def track_hourly_activity(
    feed: DataFrame, seen: StoredTable, mart: StoredTable
) -> DataStreamWriter:
    """Deduplicate trips from the raw feed and recompute hourly metrics for dates with new trips."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen.insert_new(batch_df, order=["record_id"])
        refresh(mart, seen, hourly_activity)

    trips = from_text(feed).selectExpr("record_id", *seen.spec.fields)
    return trips.writeStream.foreachBatch(process_batch)


def stream_pages_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived pages into the model, with restarts, and return the daily mart."""
    root = scratch_folder(spark, "stream")
    model = TripModel(spark, root)
    model.create(keep_marts=True)
    job = partial(
        load_pages, model=model, unreadable=StoredTable(spark, root, UNREADABLE_PAGES)
    )
    replay(read_page_archive(spark, data_dir), "page_no", job, root)
    return model.marts["daily_kpis"].read()


def stream_insert_new_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending loads, with restarts, and return the newly inserted trips."""
    root = scratch_folder(spark, "stream")
    new_trips_table = StoredTable(spark, root, FACT_TRIPS.with_fields(load_no=LONG))
    new_trips_table.create()
    job = partial(
        append_new_trips, table=new_trips_table, history=read_trips(spark, data_dir)
    )
    replay(read_input(spark, data_dir, "trip_loads"), "load_no", job, root)
    return new_trips_table.read().selectExpr(
        "trip_id",
        "load_no",
        "taxi_id",
        "trip_start_timestamp",
        "tips",
        "trip_total",
        "is_outlier",
    )


def stream_hourly_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, with restarts, and return exact trip counts, taxi counts and revenue by hour."""
    root = scratch_folder(spark, "stream")
    trips_table = StoredTable(spark, root, HOURLY_TRIPS)
    mart = StoredTable(spark, root, HOURLY_ACTIVITY)
    mart.create()
    feed = read_feed(spark, data_dir).selectExpr("record_id", "taxi_id", *CORE_FIELDS)
    replay(
        feed,
        "record_id",
        partial(track_hourly_activity, seen=trips_table, mart=mart),
        root,
    )
    return mart.read().drop("trip_date")
