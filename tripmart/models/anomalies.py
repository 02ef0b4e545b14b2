"""Multivariate anomaly scoring for trips.

Log-scaled fare, distance and duration are compared with the means of other trips on the same
route. The residuals are usually correlated: a detour raises all three. The Mahalanobis distance
therefore also detects trips whose values are individually plausible but mutually inconsistent.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import literal, alias_exprs, safe_divide
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import measure
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.sources.inputs import read_trips

MEASURES = ("fare", "trip_miles", "trip_seconds")

# Weight of the citywide mean, in trips, when smoothing a route's mean.
PRIOR_WEIGHT = 0.25

# The 97.5th percentile of chi-squared with three degrees of freedom. Trips above it are excluded
# from the final covariance estimate.
INLIER_THRESHOLD = 9.35

_RESIDUAL_COLUMNS = tuple(f"gap_{name}" for name in MEASURES)


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Score each trip using its non-null measures; higher scores are more anomalous.

    ``anomaly_score`` is a negative log-likelihood: half the square of ``measure_distance`` plus
    ``route_rarity``. ``main_factor`` is the measure with the largest absolute standardized residual.
    """
    residuals = _compute_route_residuals(trips)
    initial_covariance = _estimate_covariance(residuals)
    covariance = _estimate_covariance(
        residuals,
        only=f"{_squared_mahalanobis_sql(initial_covariance)} <= {INLIER_THRESHOLD}",
    )
    z_score_structs = ", ".join(
        f"if({column} IS NULL, NULL, struct(abs({column}) / {literal(stddev)} AS size, '{name}' AS name))"
        for name, column, stddev in zip(
            MEASURES, _RESIDUAL_COLUMNS, np.sqrt(covariance.diagonal())
        )
    )
    return residuals.selectExpr(
        "*", f"{_squared_mahalanobis_sql(covariance)} AS squared"
    ).selectExpr(
        "trip_id",
        "squared / 2 + route_rarity AS anomaly_score",
        "sqrt(squared) AS measure_distance",
        "route_rarity",
        f"greatest({z_score_structs}).name AS main_factor",
        "is_outlier = 1 AS rule_outlier",
    )


def _compute_route_residuals(trips: DataFrame) -> DataFrame:
    """Compute route rarity and each measure's residual from its leave-one-out route mean."""
    log_exprs = {
        name: f"signum({name}) * log1p(abs(double({name})))" for name in MEASURES
    }
    scaled_trips = trips.select(
        "trip_id", "is_outlier", *ROUTE_COLUMNS, *alias_exprs(**log_exprs)
    )
    agg_exprs = {
        f"{f}_{name}": f"{f}({name})" for name in MEASURES for f in ("sum", "count")
    }
    route_stats = measure(
        scaled_trips.groupBy(*ROUTE_COLUMNS).agg(
            *alias_exprs(route_trips="count(*)", **agg_exprs)
        ),
        all_trips=total("route_trips"),
        **{
            name: safe_divide(f"sum(sum_{name})", f"sum(count_{name})")
            for name in MEASURES
        },
    )
    residual_exprs = {
        column: f"{name} - (sum_{name} - {name} + {PRIOR_WEIGHT} * {literal(route_stats.figures[name])})"
        f" / (count_{name} - 1 + {PRIOR_WEIGHT})"
        for name, column in zip(MEASURES, _RESIDUAL_COLUMNS)
    }
    rarity_expr = f"ln({route_stats.figures['all_trips']} / route_trips)"
    return join_lookup(scaled_trips, route_stats, ROUTE_COLUMNS).select(
        "trip_id",
        "is_outlier",
        *alias_exprs(route_rarity=rarity_expr, **residual_exprs),
    )


def _estimate_covariance(residuals: DataFrame, only: str = "true") -> np.ndarray:
    """Estimate covariance from trips with no null measures, regularized to remain invertible."""
    flagged = residuals.selectExpr(
        *_RESIDUAL_COLUMNS,
        f"{' + '.join(_RESIDUAL_COLUMNS)} IS NOT NULL AND {only} AS used",
    )
    moment_exprs = (
        f"coalesce(avg(if(used, {a} * {b}, NULL)), {int(a == b)})"
        for a in _RESIDUAL_COLUMNS
        for b in _RESIDUAL_COLUMNS
    )
    moments = np.reshape(
        flagged.selectExpr(*moment_exprs).first(), (len(_RESIDUAL_COLUMNS), -1)
    )
    return moments + 1e-6 * np.eye(len(_RESIDUAL_COLUMNS))


def _squared_mahalanobis_sql(covariance: np.ndarray) -> str:
    """Build a SQL expression for the squared Mahalanobis distance over the non-null measures."""
    distance_exprs = []
    for size in range(len(_RESIDUAL_COLUMNS), 0, -1):
        for subset in combinations(range(len(_RESIDUAL_COLUMNS)), size):
            whitening = np.linalg.inv(
                np.linalg.cholesky(covariance[np.ix_(subset, subset)])
            )
            components = (
                " + ".join(
                    f"{literal(weight)} * {_RESIDUAL_COLUMNS[i]}"
                    for weight, i in zip(row, subset)
                )
                for row in whitening
            )
            distance_exprs.append(
                " + ".join(f"pow({component}, 2)" for component in components)
            )
    return f"coalesce({', '.join(distance_exprs)}, 0)"


def trip_anomaly_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each trip based on its fare, distance, duration and route."""
    return score_anomalies(read_trips(spark, data_dir))
