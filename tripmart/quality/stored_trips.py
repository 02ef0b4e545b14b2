"""Column profiling and data quality checks for stored trips, beyond the standard checks."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from tripmart.functions.measures import total
from tripmart.functions.sql import explode_records, literal, alias_exprs, record
from tripmart.functions.trips import trip_starts_in_period
from tripmart.operators.intervals import count_overlaps
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import materialize
from tripmart.schemas import ROUTE_COLUMNS, TRIP_FIELDS
from tripmart.settings import REPORTING_PERIOD, Period
from tripmart.sources.inputs import read_trips

# Deduplication key: trips that match on all of these columns are the same ride.
RIDE_KEY_FIELDS = (
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    *ROUTE_COLUMNS,
    "trip_total",
)

# Maps each column type to the common type its values are cast to and its min/max aggregations.
_PROFILE_SPECS = {
    NumericType: ("double", {"min_number": "min(value)", "max_number": "max(value)"}),
    TimestampNTZType: (
        "timestamp_ntz",
        {"min_time": "min(value)", "max_time": "max(value)"},
    ),
    StringType: ("string", {"max_length": "max(char_length(value))"}),
}


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile every numeric, timestamp_ntz and string column.

    Reports the null count, exact distinct count and min/max values (max length for strings).
    """
    profiles = [
        _profile_column_group(table, columns, common_type, agg_exprs)
        for dtype, (common_type, agg_exprs) in _PROFILE_SPECS.items()
        if (
            columns := [
                field.name
                for field in table.schema
                if isinstance(field.dataType, dtype)
            ]
        )
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), profiles)


def _profile_column_group(
    table: DataFrame,
    columns: Sequence[str],
    common_type: str,
    agg_exprs: dict[str, str],
) -> DataFrame:
    """Profile columns that share a common type, using value counts computed in a single scan."""
    cast_exprs = ", ".join(f"CAST({column} AS {common_type})" for column in columns)
    unpivoted = table.selectExpr(f"posexplode(array({cast_exprs})) AS (place, value)")
    column_indices = table.sparkSession.range(len(columns), numPartitions=1)
    return (
        unpivoted.groupBy("place", "value")
        .count()
        .union(column_indices.selectExpr("int(id)", "NULL", "0L"))
        .groupBy(
            *alias_exprs(
                column_name=f"array({', '.join(map(literal, columns))})[place]"
            )
        )
        .agg(
            *alias_exprs(
                null_count=total("if(value IS NULL, count, 0)"),
                distinct_count="count(value)",
                **agg_exprs,
            )
        )
    )


def find_reporting_gaps(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return date ranges with no trips, for each company with at least one trip in the period."""
    dates = (
        trips.filter(trip_starts_in_period(period))
        .select("company", "trip_date")
        .dropna()
    )
    window = "OVER (PARTITION BY company ORDER BY trip_date)"
    adjacent_dates = dates.distinct().selectExpr(
        "*", f"lag(trip_date) {window} AS before", f"lead(trip_date) {window} AS after"
    )
    preceding_gap = record(
        gap_start=f"coalesce(before + 1, {literal(period.first_day)})",
        gap_end="trip_date - 1",
    )
    trailing_gap = record(
        gap_start="trip_date + 1",
        gap_end=f"if(after IS NULL, {literal(period.last_day)}, NULL)",
    )
    return (
        adjacent_dates.select("company", explode_records([preceding_gap, trailing_gap]))
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_days")
    )


def find_duplicate_rides(trips: DataFrame) -> DataFrame:
    """Return the duplicate trips of each ride, excluding the canonical (smallest) trip ID."""
    rides = trips.filter(
        "taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL"
    ).selectExpr(
        "trip_id",
        *RIDE_KEY_FIELDS,
        f"xxhash64({', '.join(RIDE_KEY_FIELDS)}) AS ride_hash",
    )
    # Duplicates are rare, so shuffle only the hashes, then compare candidates on the full key.
    duplicate_hashes = (
        rides.groupBy("ride_hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(join_lookup(rides, duplicate_hashes, ["ride_hash"]))
    ride_groups = candidates.groupBy(*RIDE_KEY_FIELDS).agg(
        *alias_exprs(kept_trip_id="min(trip_id)", ride_copies="count(*)")
    )
    return (
        join_lookup(candidates, ride_groups, RIDE_KEY_FIELDS)
        .filter("trip_id != kept_trip_id")
        .selectExpr("trip_id", "kept_trip_id", "ride_copies", "trip_total")
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that overlap in time with other trips of the same taxi, with overlap counts."""
    start = "trip_start_timestamp"
    end = "trip_end_timestamp"
    intervals = trips.filter("taxi_id IS NOT NULL").selectExpr(
        "trip_id", "taxi_id", start, end
    )
    return count_overlaps(intervals, "trip_id", "taxi_id", start, end).filter(
        "overlap_count > 0"
    )


def column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct counts and min/max per trip column, for a data dictionary."""
    return profile_columns(read_trips(spark, data_dir).selectExpr(*TRIP_FIELDS))


def reporting_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges within the reporting period in which a company has no trips."""
    return find_reporting_gaps(read_trips(spark, data_dir))


def duplicate_rides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides that the marts overcount because they are stored under multiple trip IDs."""
    return find_duplicate_rides(read_trips(spark, data_dir))


def overlapping_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping trips per taxi, which indicate a meter left on or a shared taxi ID."""
    return find_overlapping_trips(read_trips(spark, data_dir))
