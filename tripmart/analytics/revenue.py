"""Revenue trends and revenue drivers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import week_start
from tripmart.functions.measures import metrics
from tripmart.functions.sql import (
    explode_records,
    literal,
    alias_exprs,
    safe_divide,
    record,
)
from tripmart.functions.trips import IS_CLEAN, trip_starts_in_period
from tripmart.plans.marts import daily_kpis
from tripmart.settings import REPORTING_PERIOD, Period
from tripmart.sources.inputs import read_trips

REVENUE_COMPONENTS = ("fare", "tips", "extras", "tolls")
REVENUE_FACTORS = (
    "total_trips",
    "active_taxis",
    "total_trip_miles",
    "total_trip_seconds",
)


def _date_range_window(date_col: str, start_offset: int, end_offset: int) -> str:
    """Build a range window over day offsets, for tables with at most one row per date.

    Such tables don't grow with trip volume, so the window needs no partitioning.
    """
    bounds = (
        f"{abs(days)} {'PRECEDING' if days < 0 else 'FOLLOWING'}"
        for days in (start_offset, end_offset)
    )
    return f"OVER (ORDER BY unix_date({date_col}) RANGE BETWEEN {' AND '.join(bounds)})"


def scorecards(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return the period's KPIs as one row. Taxis with only outlier trips still count as active."""
    return trips.filter(trip_starts_in_period(period)).agg(
        *alias_exprs(
            **metrics("total_revenue", "total_trips", "avg_fare", only=IS_CLEAN),
            **metrics("active_taxis"),
            **metrics("total_trip_seconds", "total_tips", only=IS_CLEAN),
            outlier_rate_pct=safe_divide("100 * sum(is_outlier)", "count(*)"),
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Aggregate revenue, average fare and active taxis by date.

    Uses trips because the daily mart lacks the non-null fare count needed for the average.
    """
    return (
        trips.filter(f"{IS_CLEAN} AND trip_date IS NOT NULL")
        .groupBy("trip_date")
        .agg(*alias_exprs(**metrics("total_revenue", "avg_fare", "active_taxis")))
    )


def weekly_comparison(trips: DataFrame) -> DataFrame:
    """Compute weekly metrics and their ratios to the previous calendar week."""
    weekly_metrics = (
        trips.filter("trip_date IS NOT NULL")
        .groupBy(*alias_exprs(week_start=week_start("trip_date")))
        .agg(
            *alias_exprs(
                **metrics("total_trips", "total_revenue", "avg_fare", only=IS_CLEAN),
                **metrics("active_taxis"),
            )
        )
    )

    def week_over_week_ratio(metric: str) -> str:
        return safe_divide(
            metric, f"max({metric}) {_date_range_window('week_start', -7, -7)}"
        )

    return weekly_metrics.select(
        "*",
        *alias_exprs(
            trips_ratio=week_over_week_ratio("total_trips"),
            revenue_ratio=week_over_week_ratio("total_revenue"),
            avg_fare_ratio=week_over_week_ratio("avg_fare"),
        ),
    )


def revenue_components(daily: DataFrame) -> DataFrame:
    """Unpivot each date's four revenue components into amounts and shares of their sum."""
    components_sum = " + ".join(
        f"total_{component}" for component in REVENUE_COMPONENTS
    )
    component_structs = (
        record(
            component=literal(component),
            amount=f"total_{component}",
            amount_share=safe_divide(f"total_{component}", components_sum),
        )
        for component in REVENUE_COMPONENTS
    )
    return daily.select("trip_date", explode_records(component_structs))


def revenue_correlation(daily: DataFrame) -> DataFrame:
    """Compute each factor's Pearson correlation with daily revenue; null if either is constant."""

    def correlation_expr(factor: str) -> str:
        both_vary = (
            f"min({factor}) < max({factor}) AND min(total_revenue) < max(total_revenue)"
        )
        stddev_product = f"stddev_pop({factor}) * stddev_pop(total_revenue)"
        return f"if({both_vary}, {safe_divide(f'covar_pop({factor}, total_revenue)', stddev_product)}, NULL)"

    factor_structs = {
        name: record(
            variable=literal(name),
            day_count="count(*)",
            correlation=correlation_expr(name),
        )
        for name in REVENUE_FACTORS
    }
    return daily.agg(*alias_exprs(**factor_structs)).select(
        explode_records(factor_structs)
    )


def revenue_seasonality(daily: DataFrame) -> DataFrame:
    """Decompose revenue into a centred seven-day trend and a seasonal factor per weekday."""
    week_window = _date_range_window("trip_date", -3, 3)
    trend = f"if(count(*) {week_window} = 7, double(sum(total_revenue) {week_window}) / 7, NULL)"
    weekday_factor = (
        "avg(if(trend > 0, double(total_revenue) / trend, NULL)) "
        "OVER (PARTITION BY weekday(trip_date))"
    )
    return (
        daily.selectExpr("trip_date", "total_revenue", f"{trend} AS trend")
        .selectExpr("*", f"{weekday_factor} AS weekday_factor")
        .selectExpr(
            "*", f"{safe_divide('total_revenue', 'weekday_factor')} AS adjusted_revenue"
        )
    )


def revenue_drop_alerts(
    daily: DataFrame, lookback_days: int = 7, max_drop: Decimal = Decimal("0.2")
) -> DataFrame:
    """Flag dates whose revenue is more than ``max_drop`` below the trailing average.

    Dates without trips are excluded from the average. The comparison uses exact decimals.
    """
    trailing_window = _date_range_window("trip_date", -lookback_days, -1)
    history = daily.selectExpr(
        "trip_date",
        "total_revenue",
        f"int(count(*) {trailing_window}) AS prior_days",
        f"sum(total_revenue) {trailing_window} AS prior_revenue",
    )
    is_below_threshold = f"total_revenue * prior_days < {1 - max_drop} * prior_revenue"
    return history.select(
        "*",
        *alias_exprs(
            moving_avg=safe_divide("prior_revenue", "prior_days"),
            revenue_ratio=safe_divide(
                "total_revenue * prior_days", "greatest(prior_revenue, 0)"
            ),
            alert=f"coalesce(prior_revenue > 0 AND {is_below_threshold}, false)",
        ),
    ).drop("prior_revenue")


def scorecards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's revenue, trips, average fare, taxis, duration, tips and outlier rate."""
    return scorecards(read_trips(spark, data_dir))


def daily_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, average fare and active taxis."""
    return daily_trend(read_trips(spark, data_dir))


def weekly_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue, trip volume and average fare week over week."""
    return weekly_comparison(read_trips(spark, data_dir))


def revenue_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue into fares, tips, extras and tolls."""
    return revenue_components(daily_kpis(read_trips(spark, data_dir)))


def revenue_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily revenue with trip count, active taxis, distance and duration."""
    return revenue_correlation(daily_kpis(read_trips(spark, data_dir)))


def revenue_seasonality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its trend, weekday factor and seasonally adjusted value."""
    return revenue_seasonality(daily_kpis(read_trips(spark, data_dir)))


def revenue_drop_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with its trailing seven-day average and flag drops of over 20%."""
    return revenue_drop_alerts(daily_kpis(read_trips(spark, data_dir)))
