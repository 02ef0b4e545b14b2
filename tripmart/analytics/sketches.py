"""Approximate distinct counts and heavy hitters for taxi ids, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import week_start
from tripmart.functions.measures import total
from tripmart.functions.sql import (
    explode_records,
    literal,
    alias_exprs,
    null_safe_isin,
    record,
)
from tripmart.functions.trips import PICKUP_AREA
from tripmart.schemas import BINARY, DATE, INT, LONG, TableSpec
from tripmart.session import scratch_folder
from tripmart.sources.inputs import read_trips
from tripmart.sources.stored_table import StoredTable

# HyperLogLog with 2^14 registers: 0.8% standard error and at most 16 kB per sketch.
SKETCH_BITS = 14

TAXI_SKETCHES = TableSpec(
    "taxi_sketches",
    {
        "trip_date": DATE,
        "pickup_community_area": INT,
        "trip_count": LONG,
        "taxis": BINARY,
    },
    ("trip_date", "pickup_community_area"),
    "trip_date",
    calendar_sized=True,
)

GRAINS = {
    "day": "trip_date",
    "week": week_start("trip_date"),
    "month": "trunc(trip_date, 'MM')",
}


def build_taxi_sketches(trips: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of taxi ids per date and pickup area."""
    # Hash the ids first, because the sketch ignores empty strings.
    return (
        trips.filter("taxi_id IS NOT NULL AND trip_date IS NOT NULL")
        .select(
            "trip_date",
            *alias_exprs(pickup_community_area=PICKUP_AREA, taxi="xxhash64(taxi_id)"),
        )
        .groupBy(*TAXI_SKETCHES.key)
        .agg(
            *alias_exprs(
                trip_count="count(*)", taxis=f"hll_sketch_agg(taxi, {SKETCH_BITS})"
            )
        )
    )


def estimate_active_taxis(sketches: DataFrame) -> DataFrame:
    """Return trip counts and estimated distinct taxis by area at day, week and month grain."""
    periods = (
        record(grain=literal(name), period_start=start)
        for name, start in GRAINS.items()
    )
    return (
        sketches.select("*", explode_records(periods))
        .groupBy("grain", "period_start", "pickup_community_area")
        .agg(
            *alias_exprs(
                trip_count=total("trip_count"),
                active_taxis="hll_sketch_estimate(hll_union_agg(taxis))",
            )
        )
    )


def find_heavy_hitter_taxis(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the taxi ids that account for at least ``min_share`` of trips with a non-null id.

    A Misra-Gries sketch selects a few hundred candidates, and a second pass counts only those.
    """
    ids = trips.filter("taxi_id IS NOT NULL").selectExpr(
        "taxi_id", "xxhash64(taxi_id) AS id_hash"
    )
    (candidates,) = ids.freqItems(["id_hash"], support=min_share / 2).first()
    return (
        ids.groupBy(
            *alias_exprs(
                taxi_id=f"if({null_safe_isin('id_hash', candidates)}, taxi_id, NULL)"
            )
        )
        .agg(
            *alias_exprs(estimated_trips="count(*)", all_trips="sum(count(*)) OVER ()")
        )
        .filter(f"taxi_id IS NOT NULL AND estimated_trips >= {min_share} * all_trips")
    )


def approx_active_taxis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active taxis by area and day, week or month by merging stored daily sketches."""
    sketch_table = StoredTable(spark, scratch_folder(spark, "sketches"), TAXI_SKETCHES)
    sketch_table.replace(build_taxi_sketches(read_trips(spark, data_dir)))
    return estimate_active_taxis(sketch_table.read())


def approx_heavy_taxis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxi ids with implausibly high trip counts, such as a meter's default id."""
    return find_heavy_hitter_taxis(read_trips(spark, data_dir))
