"""The five dashboard marts, each built from staged trips."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tripmart.functions.measures import METRIC_NAMES, metrics, money_rollup, total
from tripmart.functions.sql import explode_records, alias_exprs, record
from tripmart.functions.trips import IS_CLEAN, DROPOFF_AREA, PICKUP_AREA
from tripmart.limits import BROADCAST_BYTES
from tripmart.operators.joins import join_lookup, shuffle_join
from tripmart.operators.materialize import has_large_parquet_input, measure
from tripmart.schemas import (
    DAILY_KPIS,
    HOURLY_KPIS,
    PAYMENT_KPIS,
    ROUTE_COLUMNS,
    ROUTE_TAXIS,
    ZONE_COORDS,
    ZONE_KPIS,
    TableSpec,
)
from tripmart.settings import OUTSIDE_CITY
from tripmart.sources.inputs import read_trips

# Builds a mart from source rows.
MartBuilder = Callable[[DataFrame], DataFrame]

# Takes an existing mart and new source rows, and returns the incrementally updated mart.
MartExtender = Callable[[DataFrame, DataFrame], DataFrame]

TRIP_ENDPOINTS = ("pickup", "dropoff")


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips by date and count the excluded outliers.

    Dates that contain only outliers are omitted.
    """
    return (
        trips.filter("trip_date IS NOT NULL")
        .groupBy("trip_date")
        .agg(
            *alias_exprs(
                **_get_metric_exprs(DAILY_KPIS, only=IS_CLEAN),
                outlier_count="sum(is_outlier)",
                has_clean_trip=f"bool_or({IS_CLEAN})",
            )
        )
        .filter("has_clean_trip")
        .drop("has_clean_trip")
    )


def hourly_kpis(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips by date and hour. Hours without trips are omitted."""
    return (
        trips.filter(f"{IS_CLEAN} AND trip_date IS NOT NULL")
        .groupBy(*HOURLY_KPIS.key)
        .agg(
            *alias_exprs(
                trip_weekday="weekday(trip_date)", **_get_metric_exprs(HOURLY_KPIS)
            )
        )
    )


def zone_kpis(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips by pickup and dropoff area, using -1 for locations outside the city."""
    return (
        trips.filter(IS_CLEAN)
        .groupBy(
            *alias_exprs(
                pickup_community_area=PICKUP_AREA, dropoff_community_area=DROPOFF_AREA
            )
        )
        .agg(*alias_exprs(**_get_metric_exprs(ZONE_KPIS)))
    )


def route_taxis(trips: DataFrame) -> DataFrame:
    """Return the route and taxi of each clean trip with a non-null ``taxi_id``."""
    trips_with_taxi = trips.filter(f"{IS_CLEAN} AND taxi_id IS NOT NULL")
    return trips_with_taxi.select(*ROUTE_TAXIS.key).fillna(OUTSIDE_CITY, ROUTE_COLUMNS)


def extend_zone_kpis(
    mart: DataFrame, new_trips: DataFrame, seen_taxis: DataFrame
) -> DataFrame:
    """Add new trips to the zone mart, given the distinct ``route_taxis`` of its existing trips.

    All metrics are additive except ``active_taxis``, which only increases for taxis new to a route.
    """
    new_taxis = shuffle_join(
        route_taxis(new_trips).distinct(), seen_taxis, ROUTE_TAXIS.key, "left_anti"
    )
    taxi_deltas = new_taxis.selectExpr(*ROUTE_COLUMNS, "1L AS active_taxis")
    return sum_by_key(
        ZONE_KPIS.key, mart, zone_kpis(new_trips).drop("active_taxis"), taxi_deltas
    )


def zone_coords(trips: DataFrame) -> DataFrame:
    """Compute each area's traffic-weighted centroid from all pickups and dropoffs."""
    return compute_area_centroids(zone_point_sums(trips))


def compute_area_centroids(point_sums: DataFrame) -> DataFrame:
    means = alias_exprs(
        avg_latitude="latitudes / points", avg_longitude="longitudes / points"
    )
    return point_sums.select("community_area", *means)


def zone_point_sums(trips: DataFrame) -> DataFrame:
    """Count trip endpoints and sum their coordinates by area. Unlike means, these are additive."""
    endpoints = (
        record(
            community_area=f"{endpoint}_community_area",
            latitude=f"{endpoint}_centroid_latitude",
            longitude=f"{endpoint}_centroid_longitude",
        )
        for endpoint in TRIP_ENDPOINTS
    )
    return (
        trips.select(explode_records(endpoints))
        .dropna()
        .groupBy("community_area")
        .agg(
            *alias_exprs(
                points="count(*)",
                latitudes="sum(latitude)",
                longitudes="sum(longitude)",
            )
        )
    )


def payment_kpis(trips: DataFrame, keep_null_company: bool = False) -> DataFrame:
    """Aggregate clean trips by date, payment type and company, dropping rows with a null key.

    With ``keep_null_company``, trips with a null company are grouped under an empty string.
    """
    if keep_null_company:
        trips = trips.fillna({"company": ""})
    return (
        trips.filter(IS_CLEAN)
        .dropna(subset=PAYMENT_KPIS.key)
        .groupBy(*PAYMENT_KPIS.key)
        .agg(*alias_exprs(**_get_metric_exprs(PAYMENT_KPIS)))
    )


def extend_payment_kpis(mart: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Add new trips to the payment mart. It holds only sums, so earlier trips aren't needed."""
    return sum_by_key(PAYMENT_KPIS.key, mart, payment_kpis(new_trips))


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum their non-key columns by key, treating missing columns as 0."""
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sums = {
        name: f"CAST({total(name)} AS {dtype})"
        for name, dtype in df.dtypes
        if name not in keys
    }
    return df.groupBy(*keys).agg(*alias_exprs(**sums))


def roll_up(mart: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up trips and revenue to a coarser grain. Taxi counts are non-additive and omitted."""
    return mart.groupBy(*keys).agg(
        *alias_exprs(
            total_trips=total("total_trips"),
            total_revenue=money_rollup("total_revenue"),
        )
    )


def encode_taxi_ids(trips: DataFrame) -> DataFrame:
    """Encode taxi ids as integers in large inputs to reduce the shuffle size of distinct counts.

    The ids are left unchanged if the mapping is too large to broadcast.
    """
    if not has_large_parquet_input(trips):
        return trips
    taxis = trips.select("taxi_id").dropna().distinct()
    id_mapping = measure(
        taxis.selectExpr("taxi_id", "monotonically_increasing_id() AS _taxi")
    )
    if id_mapping.size > BROADCAST_BYTES.of(trips.sparkSession):
        return trips
    encoded_trips = join_lookup(trips, id_mapping, ["taxi_id"], "left")
    return encoded_trips.selectExpr("* EXCEPT (taxi_id, _taxi)", "_taxi AS taxi_id")


def _get_metric_exprs(spec: TableSpec, only: str | None = None) -> dict[str, str]:
    return metrics(*(name for name in spec.fields if name in METRIC_NAMES), only=only)


@dataclass(frozen=True)
class Mart:
    spec: TableSpec
    build: MartBuilder
    export_order: tuple[str, ...]

    def build_in_full(self, trips: DataFrame) -> DataFrame:
        """Return the same rows as ``build``, optimized for when every metric is needed."""
        return self.build(
            encode_taxi_ids(trips) if "active_taxis" in self.spec.fields else trips
        )


MARTS = {
    mart.spec.name: mart
    for mart in (
        Mart(DAILY_KPIS, daily_kpis, DAILY_KPIS.key),
        Mart(HOURLY_KPIS, hourly_kpis, HOURLY_KPIS.key),
        Mart(ZONE_KPIS, zone_kpis, ("total_trips DESC", *ZONE_KPIS.key)),
        Mart(ZONE_COORDS, zone_coords, ZONE_COORDS.key),
        Mart(PAYMENT_KPIS, payment_kpis, PAYMENT_KPIS.key),
    )
}


def daily_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, taxis, revenue and its components, distance, duration and outliers by date."""
    return daily_kpis(read_trips(spark, data_dir))


def hourly_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, taxi, revenue, duration and distance metrics by date and hour."""
    return hourly_kpis(read_trips(spark, data_dir))


def zone_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, taxis, revenue and miles by pickup and dropoff area."""
    return zone_kpis(read_trips(spark, data_dir))


def zone_coords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's centroid for plotting on a map."""
    return zone_coords(read_trips(spark, data_dir))


def payment_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue, tips and fares by date, payment type and company."""
    return payment_kpis(read_trips(spark, data_dir))
