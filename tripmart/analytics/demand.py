"""Trip demand by hour and weekday, computed from the hourly mart."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import alias_exprs, safe_divide
from tripmart.plans.marts import hourly_kpis
from tripmart.sources.inputs import read_trips

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def sum_trips_by(hourly_df: DataFrame, group_col: str) -> DataFrame:
    return hourly_df.groupBy(group_col).agg(
        *alias_exprs(total_trips=total("total_trips"))
    )


def hour_weekday_heatmap(hourly_df: DataFrame) -> DataFrame:
    """Pivot the share of total trips into 24 hour rows and 7 weekday columns."""
    all_hours_df = hourly_df.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id)", "0", "0L"
    )
    grand_total_expr = "sum(sum(total_trips)) OVER ()"
    share_exprs = {
        name: f"coalesce({safe_divide(f'sum(if(trip_weekday = {day}, total_trips, 0))', grand_total_expr)}, 0)"
        for day, name in enumerate(WEEKDAYS)
    }
    return (
        hourly_df.select("trip_hour", "trip_weekday", "total_trips")
        .union(all_hours_df)
        .groupBy("trip_hour")
        .agg(*alias_exprs(**share_exprs))
    )


def trips_by_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day to show peak demand."""
    return sum_trips_by(hourly_kpis(read_trips(spark, data_dir)), "trip_hour")


def trips_by_weekday_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week, with Monday as 0."""
    return sum_trips_by(hourly_kpis(read_trips(spark, data_dir)), "trip_weekday")


def hour_weekday_heatmap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hour-by-weekday demand heatmap for shift planning."""
    return hour_weekday_heatmap(hourly_kpis(read_trips(spark, data_dir)))
