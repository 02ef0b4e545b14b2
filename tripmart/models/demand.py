"""Demand forecasting and area segmentation based on weekly demand profiles.

Low-volume areas have too few trips for a reliable profile, so both models shrink an area's counts
towards the citywide profile, scaled to the area's volume.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tripmart.functions.dates import date_in_period
from tripmart.functions.sql import literal, alias_exprs, safe_divide
from tripmart.functions.trips import IS_CLEAN, trip_starts_in_period
from tripmart.models.clustering import k_means
from tripmart.models.evaluation import Predictions, evaluate_predictions
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import materialize, measure
from tripmart.settings import Period
from tripmart.sources.inputs import read_trips

# The reporting period minus its last week, which is held out to evaluate the forecast.
TRAINING_PERIOD = Period(date(2025, 12, 3), date(2026, 1, 24))

# Trip count at which an area's own counts and the citywide profile have equal weight.
PRIOR_WEIGHT = 20

BLOCK_HOURS = 3

# Standard deviations by which an area must differ from a profile to be statistically significant.
SIGNIFICANCE_THRESHOLD = 4

CITY_SEGMENT = 0

_AREA_COLUMN = "pickup_community_area"
_BLOCKS_PER_DAY = 24 // BLOCK_HOURS


def _build_weekly_grid(
    trips: DataFrame, slot: str, slots: int, is_known: str = "true"
) -> DataFrame:
    """Return one row per area and weekly time slot, for areas with pickups matching ``is_known``.

    ``seen`` counts the slot's matching pickups and ``unseen`` the rest. ``area_trips`` is the
    area's total of ``seen``, and ``city_share`` is the slot's share of the citywide total.
    """
    counts = (
        trips.filter(
            f"{IS_CLEAN} AND {_AREA_COLUMN} IS NOT NULL AND trip_date IS NOT NULL"
        )
        .groupBy(_AREA_COLUMN, *alias_exprs(slot=f"int({slot})"))
        .agg(
            *alias_exprs(
                seen=f"count_if({is_known})", unseen=f"count_if(NOT {is_known})"
            )
        )
    )
    counts_by_slot = (
        "map_from_entries(collect_list(struct(slot, struct(seen, unseen))))"
    )
    slot_window = "OVER (PARTITION BY slot)"
    return (
        counts.groupBy(_AREA_COLUMN)
        .agg(*alias_exprs(area_trips="sum(seen)", week=counts_by_slot))
        .filter("area_trips > 0")
        .selectExpr("*", f"explode(sequence(0, {slots - 1})) AS slot")
        .selectExpr(
            "* EXCEPT (week)",
            "coalesce(week[slot].seen, 0) AS seen",
            "coalesce(week[slot].unseen, 0) AS unseen",
        )
        .selectExpr(
            "*",
            f"sum(seen) {slot_window} / sum(area_trips) {slot_window} AS city_share",
        )
    )


def forecast_demand(
    trips: DataFrame, training_period: Period = TRAINING_PERIOD
) -> Predictions:
    """Return forecast and actual hourly pickups per area for the week after ``training_period``.

    The baseline is the unsmoothed mean for the same hour and weekday.
    """
    if len(training_period.days) < 7:
        raise ValueError("a weekly forecast needs at least a week to learn from")
    forecast_start = training_period.last_day + timedelta(days=1)
    day_counts = Counter(
        (day - forecast_start).days % 7 for day in training_period.days
    )
    num_weeks = f"array({', '.join(str(day_counts[day]) for day in range(7))})[int(slot div 24)]"

    grid = _build_weekly_grid(
        trips.filter(
            trip_starts_in_period(
                Period(training_period.first_day, forecast_start + timedelta(days=6))
            )
        ),
        slot=f"pmod(datediff(trip_date, {literal(forecast_start)}), 7) * 24 + trip_hour",
        slots=7 * 24,
        is_known=date_in_period("trip_date", training_period),
    )
    expected = "(area_trips * city_share)"
    lift = f"(seen + {PRIOR_WEIGHT}) / ({expected} + {PRIOR_WEIGHT})"
    forecast = materialize(
        grid.selectExpr(
            _AREA_COLUMN,
            f"{literal(forecast_start)} + int(slot div 24) AS trip_date",
            "slot % 24 AS trip_hour",
            "unseen AS actual_trips",
            f"seen / {num_weeks} AS baseline_trips",
            f"{expected} * {lift} / {num_weeks} AS forecast_trips",
        )
    )
    return evaluate_predictions(
        forecast, "actual_trips", "forecast_trips", "baseline_trips"
    )


def segment_areas_by_demand(trips: DataFrame, max_segments: int = 4) -> DataFrame:
    """Segment areas by their weekly pickup distribution, regardless of volume.

    ``distinctness`` is near 1 for areas that differ from the citywide profile only by chance. These
    form ``CITY_SEGMENT``. The rest are clustered by Hellinger distance into the fewest segments
    that leave no significant deviation, up to ``max_segments``. ``distance`` (0 to 1) measures how
    far an area is from its segment's profile; the peak and weekend share describe the segment.
    """
    slot = f"trip_weekday * {_BLOCKS_PER_DAY} + trip_hour div {BLOCK_HOURS}"
    prior = PRIOR_WEIGHT * 7
    sqrt_share = f"sqrt((seen + {prior} * city_share) / (area_trips + {prior})) AS root"
    grid = materialize(
        _build_weekly_grid(trips, slot, 7 * _BLOCKS_PER_DAY).selectExpr("*", sqrt_share)
    )
    point_exprs = alias_exprs(point="sort_array(collect_list(struct(slot, root))).root")
    areas = materialize(_run_chi_square_test(grid, "city_share", *point_exprs))
    typical_areas = areas.filter("NOT differs").selectExpr(
        _AREA_COLUMN, f"{CITY_SEGMENT} AS segment"
    )
    atypical_areas = areas.filter("differs")

    clusters = atypical_areas.selectExpr("*", "1 AS cluster")
    for num_segments in range(1, max_segments + 1):
        if num_segments > 1:
            clusters = k_means(atypical_areas, num_segments, "total_trips")
        assignments = typical_areas.union(clusters.select(_AREA_COLUMN, "cluster"))
        poor_fit_count = f"count_if(differs AND segment != {CITY_SEGMENT})"
        fit = measure(
            _evaluate_segment_fit(join_lookup(grid, assignments, [_AREA_COLUMN])),
            misfits=poor_fit_count,
        )
        if not fit.figures["misfits"]:
            break
    return join_lookup(
        fit.rows, areas.select(_AREA_COLUMN, "distinctness"), [_AREA_COLUMN]
    ).selectExpr(
        _AREA_COLUMN,
        "total_trips",
        "segment",
        "distance",
        "distinctness",
        f"int(peak div {_BLOCKS_PER_DAY}) AS peak_weekday",
        f"int(peak % {_BLOCKS_PER_DAY} * {BLOCK_HOURS}) AS peak_hour",
        "weekend_share",
    )


def _evaluate_segment_fit(grid: DataFrame) -> DataFrame:
    """Compare each area with the pooled profile of its ``segment`` and summarize that profile."""
    window = "OVER (PARTITION BY segment, slot)"
    shares = grid.selectExpr(
        "*", f"sum(seen) {window} / sum(area_trips) {window} AS share"
    )
    agg_exprs = alias_exprs(
        segment="first(segment)",
        distance="sqrt(sum(pow(root - sqrt(share), 2)) / 2)",
        peak="max_by(slot, struct(share, -slot))",
        weekend_share=f"sum(if(slot >= {5 * _BLOCKS_PER_DAY}, share, 0))",
    )
    return _run_chi_square_test(shares, "share", *agg_exprs).drop("distinctness")


def _run_chi_square_test(
    grid: DataFrame, share_col: str, *figures: Column
) -> DataFrame:
    """Run a chi-square goodness-of-fit test for each area against the profile in ``share_col``.

    The threshold accounts for the statistic's higher variance at low trip counts.
    """
    expected = f"(area_trips * {share_col})"
    chi2_term = safe_divide(f"pow(seen - {expected}, 2)", expected)
    stddev = f"sqrt(sum(2 + {safe_divide('1', expected)}))"
    is_significant = f"sum(seen) >= count(*) AND sum({chi2_term} - 1) > {SIGNIFICANCE_THRESHOLD} * {stddev}"
    return grid.groupBy(_AREA_COLUMN).agg(
        *alias_exprs(
            total_trips="sum(seen)",
            distinctness=f"avg({chi2_term})",
            differs=is_significant,
        ),
        *figures,
    )


def zone_demand_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly pickups for each area."""
    return forecast_demand(read_trips(spark, data_dir)).rows


def zone_demand_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas with similar weekly demand so that each segment can share a shift plan."""
    return segment_areas_by_demand(read_trips(spark, data_dir))
