"""Rule-based outlier detection, and statistical outlier detection per area and route."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import any_of, explode_records, literal, alias_exprs, record
from tripmart.functions.trips import DROPOFF_AREA, PICKUP_AREA, outlier_rules
from tripmart.operators.clipping import sigma_clip
from tripmart.operators.joins import join_lookup
from tripmart.operators.quantiles import build_cumulative_histogram, quantile
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.settings import OUTLIER_LIMITS, OutlierLimits
from tripmart.sources.inputs import read_trips

MEASURES = ("fare", "trip_miles", "trip_seconds")
PERCENTILES = (25, 50, 75, 99)

# The relative rank error of approx_percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_500


def outlier_trips(
    trips: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Return trips that violate any outlier rule, with a flag column for each rule."""
    rules = outlier_rules(limits)
    flags = {name: any_of([rule]) for name, rule in rules.items()}
    return trips.filter(" OR ".join(rules.values())).selectExpr(
        "trip_id",
        "taxi_id",
        "company",
        "trip_start_timestamp",
        "trip_total",
        *(f"{flag} AS {name}" for name, flag in flags.items()),
        f"{' + '.join(f'int({flag})' for flag in flags.values())} AS rules_broken",
    )


def compute_daily_outlier_rates(
    trips: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Compute the daily outlier rate and violations per rule. A trip may violate several rules."""
    rules = outlier_rules(limits)
    outlier_count = f"count_if({any_of(rules.values())})"
    return (
        trips.filter("trip_date IS NOT NULL")
        .groupBy("trip_date")
        .agg(
            *alias_exprs(
                all_trips="count(*)",
                outlier_count=outlier_count,
                outlier_rate_pct=f"100 * {outlier_count} / count(*)",
                **{name: f"count_if({rule})" for name, rule in rules.items()},
            )
        )
    )


def _unpivot_measures(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per trip and non-null measure. Null areas count as outside the city."""
    structs = (
        record(measure=literal(name), value=f"double({name})") for name in measures
    )
    areas = alias_exprs(
        pickup_community_area=PICKUP_AREA, dropoff_community_area=DROPOFF_AREA
    )
    return trips.select(
        "trip_id", "is_outlier", *areas, explode_records(structs)
    ).filter("value IS NOT NULL")


def find_iqr_outliers(trips: DataFrame) -> DataFrame:
    """Find fares and durations more than 1.5 IQR below their route's Q1 or above its Q3."""
    values = _unpivot_measures(trips, ("fare", "trip_seconds"))
    group_keys = [*ROUTE_COLUMNS, "measure"]
    quartiles = (
        build_cumulative_histogram(values, group_keys, "value")
        .groupBy(*group_keys)
        .agg(*alias_exprs(q1=quantile("value", 25), q3=quantile("value", 75)))
    )
    # Scale to integer hundredths so the comparison is exact, even for values on an IQR fence.
    value, q1, q3 = (f"rint({name} * 100)" for name in ("value", "q1", "q3"))
    return (
        join_lookup(values, quartiles, group_keys)
        .filter(f"2 * greatest({q1} - {value}, {value} - {q3}) > 3 * ({q3} - {q1})")
        .selectExpr("trip_id", "measure", *ROUTE_COLUMNS, "value", "q1", "q3")
    )


def find_zscore_outliers(trips: DataFrame, threshold: float = 3) -> DataFrame:
    """Find values over ``threshold`` sample standard deviations from their pickup area's mean."""
    values = _unpivot_measures(trips, MEASURES)
    group_keys = ["pickup_community_area", "measure"]
    area_stats = (
        values.groupBy(*group_keys)
        .agg(
            *alias_exprs(
                mean="avg(value)",
                deviation="stddev(value)",
                varies="min(value) < max(value)",
            )
        )
        .filter("varies")
    )
    return (
        join_lookup(values, area_stats, group_keys)
        .selectExpr(
            "trip_id",
            "measure",
            "pickup_community_area",
            "value",
            "try_divide(value - mean, deviation) AS z_score",
            "is_outlier = 1 AS rule_outlier",
        )
        .filter(f"abs(z_score) > {threshold} AND NOT isnan(z_score)")
    )


def sigma_clip_durations(trips: DataFrame, sigmas: int = 3) -> DataFrame:
    """Summarize durations per pickup area, sigma clipping iteratively to avoid outlier masking."""
    durations = trips.selectExpr(
        f"{PICKUP_AREA} AS pickup_community_area", "trip_seconds"
    )
    return sigma_clip(
        durations, "pickup_community_area", "trip_seconds", sigmas
    ).selectExpr(
        "pickup_community_area",
        "kept_count",
        "removed_count",
        "int(passes) AS rounds",
        "mean AS mean_seconds",
        "deviation AS stddev_seconds",
        "maximum AS max_kept_seconds",
    )


def compute_approx_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of each measure by pickup area, using mergeable, bounded-size sketches."""
    fractions = f"array({', '.join(literal(pct / 100) for pct in percentiles)})"
    # One column per measure keeps the group count low enough to avoid sort-based aggregation.
    sketches = {
        name: record(
            measure=literal(name),
            value_count=f"count({name})",
            found=f"approx_percentile(double({name}), {fractions}, {SKETCH_ACCURACY})",
        )
        for name in MEASURES
    }
    return (
        trips.groupBy(*alias_exprs(pickup_community_area=PICKUP_AREA))
        .agg(*alias_exprs(**sketches))
        .select("pickup_community_area", explode_records(MEASURES))
        .filter("value_count > 0")
        .select(
            "*",
            *alias_exprs(
                **{f"p{pct}": f"found[{i}]" for i, pct in enumerate(percentiles)}
            ),
        )
        .drop("found")
    )


def outlier_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier trips excluded from the marts and the rules they violate."""
    return outlier_trips(read_trips(spark, data_dir))


def outlier_rate_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers by day and rule. A spike usually indicates an upstream problem."""
    return compute_daily_outlier_rates(read_trips(spark, data_dir))


def outliers_iqr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares and durations that are IQR outliers for their route."""
    return find_iqr_outliers(read_trips(spark, data_dir))


def outliers_zscore_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-score outliers per pickup area and whether the fixed rules also flag them."""
    return find_zscore_outliers(read_trips(spark, data_dir))


def outliers_sigma_clipping_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a duration limit for each pickup area by sigma clipping until convergence."""
    return sigma_clip_durations(read_trips(spark, data_dir))


def approx_trip_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, distance and duration quantiles by area, for reviewing the fixed limits."""
    return compute_approx_quantiles(read_trips(spark, data_dir))
