"""Real-time dispatch views, maintained as streaming aggregations in Spark's state store.

The state holds one row per window and area, or per taxi, and trips may arrive out of order. Each
micro-batch upserts the full current value of the rows it changed, so writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.measures import metrics
from tripmart.functions.sql import alias_exprs
from tripmart.functions.trips import IS_CLEAN, CORE_FIELDS, PICKUP_AREA
from tripmart.schemas import (
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    ROUTE_COLUMNS,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from tripmart.session import scratch_folder
from tripmart.sources.inputs import from_typed, read_input
from tripmart.sources.stored_table import StoredTable
from tripmart.streaming.runner import replay

ZONE_DEMAND = TableSpec(
    "zone_demand",
    {
        "window_start": TIMESTAMP,
        "window_end": TIMESTAMP,
        "pickup_community_area": INT,
        "pickups": LONG,
        "total_revenue": MONEY_TOTAL,
        "window_date": DATE,
    },
    ("window_start", "pickup_community_area"),
    "window_date",
    calendar_sized=True,
)

TAXI_STATE = TableSpec(
    "taxi_state",
    {
        "taxi_id": STRING,
        "total_trips": LONG,
        "total_revenue": MONEY_TOTAL,
        "first_start": TIMESTAMP,
        "last_trip_id": STRING,
        "last_start": TIMESTAMP,
        "last_dropoff_area": INT,
    },
    ("taxi_id",),
)


def zone_demand(
    trips: DataFrame, length: str = "1 hour", step: str = "15 minutes"
) -> DataFrame:
    """Aggregate clean pickups and revenue by area over windows of ``length`` sliding by ``step``."""
    return (
        trips.filter(IS_CLEAN)
        .groupBy(
            window("trip_start_timestamp", length, step),
            *alias_exprs(pickup_community_area=PICKUP_AREA),
        )
        .agg(*alias_exprs(pickups="count(*)", **metrics("total_revenue")))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
            "date(window.start) AS window_date",
        )
    )


def taxi_state(trips: DataFrame) -> DataFrame:
    """Compute each taxi's totals and latest dropoff area from its clean trips."""
    last_trip_expr = (
        "max(struct(trip_start_timestamp, trip_id, dropoff_community_area))"
    )
    return (
        trips.filter(
            f"{IS_CLEAN} AND taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL"
        )
        .groupBy("taxi_id")
        .agg(
            *alias_exprs(
                **metrics("total_trips", "total_revenue"),
                first_start="min(trip_start_timestamp)",
                last_trip_id=f"{last_trip_expr}.trip_id",
                last_start=f"{last_trip_expr}.trip_start_timestamp",
                last_dropoff_area=f"{last_trip_expr}.dropoff_community_area",
            )
        )
    )


def upsert_changes(aggregated_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _replay_view(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    build_view: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    root = scratch_folder(spark, "stream")
    table = StoredTable(spark, root, spec)
    table.create()
    replay(
        read_input(spark, data_dir, "trips").selectExpr(
            "taxi_id", *ROUTE_COLUMNS, *CORE_FIELDS
        ),
        "xxhash64(trip_id)",
        lambda trips: upsert_changes(build_view(from_typed(trips)), table),
        root,
    )
    return table.read()


def stream_zone_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips out of order and return demand by area in 1-hour windows sliding by 15 minutes."""
    return _replay_view(spark, data_dir, ZONE_DEMAND, zone_demand).drop("window_date")


def stream_taxi_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips out of order and return each taxi's running totals and latest dropoff area."""
    return _replay_view(spark, data_dir, TAXI_STATE, taxi_state)
