"""Fleet metrics: active taxis, shifts, deadhead moves and occupancy.

``taxi_id`` is skewed because many taxis report the same default ID, so these functions avoid
sending all of a taxi's raw trips to a single task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import interval_to_seconds
from tripmart.functions.measures import cents_to_money, to_cents, total
from tripmart.functions.sql import literal, alias_exprs
from tripmart.functions.trips import IS_CLEAN, DROPOFF_AREA, PICKUP_AREA
from tripmart.operators.intervals import sessionize, explode_time_slots
from tripmart.operators.ordering import OrderedGroups, previous
from tripmart.sources.inputs import read_trips

# Minimum inactivity gap that ends a shift.
SHIFT_BREAK_MINUTES = 240


def rolling_active_taxis(
    trips_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact rolling distinct taxi counts and the number of first-seen taxis for each date.

    Each active date is forward-filled until the taxi's next active date. A taxi then counts once
    per window, which reduces the distinct counts to sums.
    """
    max_window_days = max(window_days)
    over_clause = "OVER (PARTITION BY taxi_id ORDER BY trip_date)"
    intervals_df = (
        trips_df.filter("trip_date IS NOT NULL")
        .select("taxi_id", "trip_date")
        .distinct()
        .selectExpr(
            "*",
            f"least(datediff(lead(trip_date) {over_clause}, trip_date), {max_window_days}) AS days",
            f"lag(trip_date) {over_clause} IS NULL AS is_first",
        )
        .groupBy("trip_date", "days")
        .agg(
            *alias_exprs(
                taxis="count(taxi_id)", new="count(if(is_first, taxi_id, NULL))"
            )
        )
    )
    count_exprs = {
        f"taxis_{days}d": total(f"if(age < {days}, taxis, 0)") for days in window_days
    }
    return (
        intervals_df.selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(*alias_exprs(trip_date="trip_date + age"))
        .agg(
            *alias_exprs(
                **count_exprs,
                new_taxis=total("if(age = 0, new, 0)"),
                has_trips="min(age) = 0",
            )
        )
        .filter("has_trips")
        .drop("has_trips")
    )


def _filter_valid_taxi_trips(trips_df: DataFrame) -> DataFrame:
    return trips_df.filter(
        f"{IS_CLEAN} AND taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL"
    )


def taxi_shifts(
    trips_df: DataFrame, break_minutes: int = SHIFT_BREAK_MINUTES
) -> DataFrame:
    """Sessionize each taxi's trips into shifts. A null end time defaults to the start time."""
    intervals_df = _filter_valid_taxi_trips(trips_df).selectExpr(
        "*",
        "trip_start_timestamp AS shift_start",
        "coalesce(trip_end_timestamp, trip_start_timestamp) AS shift_end",
    )
    sum_exprs = {
        "total_trips": "1",
        "revenue": to_cents("trip_total"),
        "seconds": "trip_seconds",
    }
    shifts_df = sessionize(
        intervals_df, "taxi_id", "shift_start", "shift_end", break_minutes, **sum_exprs
    )
    return shifts_df.selectExpr(
        "taxi_id",
        "shift_start",
        "shift_end",
        "total_trips",
        f"{cents_to_money('revenue')} AS total_revenue",
        "seconds AS total_trip_seconds",
    )


def summarize_deadhead_moves(
    trips_df: DataFrame, break_minutes: int = SHIFT_BREAK_MINUTES
) -> DataFrame:
    """Return the empty move count and average wait by dropoff area and next pickup area."""
    completed_trips_df = (
        _filter_valid_taxi_trips(trips_df)
        .filter("trip_end_timestamp IS NOT NULL")
        .selectExpr(
            "taxi_id",
            "trip_id",
            "trip_start_timestamp AS began",
            "trip_end_timestamp AS ended",
            f"{PICKUP_AREA} AS pickup",
            f"{DROPOFF_AREA} AS dropoff",
        )
    )
    break_interval = literal(timedelta(minutes=break_minutes))
    return (
        OrderedGroups.of(
            completed_trips_df,
            ["taxi_id"],
            ["began", "ended", "trip_id"],
            sized_by=trips_df,
        )
        .scan(last=previous("struct(ended, dropoff)"))
        .rows()
        .filter(f"began >= last.ended AND began - last.ended < {break_interval}")
        .groupBy(*alias_exprs(from_area="last.dropoff", to_area="pickup"))
        .agg(
            *alias_exprs(
                move_count="count(*)",
                avg_wait_minutes=f"avg({interval_to_seconds('began - last.ended')}) / 60",
            )
        )
    )


def compute_fleet_occupancy(trips_df: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Count in-progress trips and occupied taxis per time slot, based on metered duration."""
    clean_trips_df = trips_df.filter(IS_CLEAN).select(
        "taxi_id", "trip_start_timestamp", "trip_seconds"
    )
    return (
        explode_time_slots(
            clean_trips_df, "trip_start_timestamp", "trip_seconds", slot_minutes
        )
        .groupBy("slot_start")
        .agg(
            *alias_exprs(
                trips_under_way="count(*)",
                busy_taxis="count(DISTINCT taxi_id)",
                busy_seconds="sum(slot_seconds)",
            )
        )
    )


def active_taxis_rolling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active taxis per day and over trailing 7-day and 28-day windows."""
    return rolling_active_taxis(read_trips(spark, data_dir))


def taxi_shifts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's shifts with their trip count, revenue and metered time."""
    return taxi_shifts(read_trips(spark, data_dir))


def empty_moves_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deadhead move counts and the average wait between passengers by zone pair."""
    return summarize_deadhead_moves(read_trips(spark, data_dir))


def busy_taxis_by_slot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet occupancy for each 15-minute slot."""
    return compute_fleet_occupancy(read_trips(spark, data_dir))
