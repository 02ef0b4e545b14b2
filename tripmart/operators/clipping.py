"""Sigma clipping for integers: iteratively remove outliers until none remain.

Iterations run on a histogram rather than the input rows. Bounds use exact integer arithmetic, so
values on a boundary are classified deterministically.
"""

from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tripmart.functions.sql import alias_exprs, safe_divide
from tripmart.limits import TASK_ROWS
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import measure

_BOUNDS_SCHEMA = "low long, high long"
_WITHIN_BOUNDS = "value BETWEEN low AND high"


def sigma_clip(df: DataFrame, key: str, value_col: str, sigmas: int = 3) -> DataFrame:
    """Sigma-clip the values for each key and compute summary statistics.

    Returns ``kept_count``, ``removed_count``, the number of ``passes`` that removed outliers, and
    the ``mean``, sample standard ``deviation`` and ``maximum`` of the retained values.
    """
    histogram = measure(
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(key, *alias_exprs(value=value_col))
        .agg(*alias_exprs(frequency="count(*)"))
    )
    counts = histogram.rows
    max_rows = TASK_ROWS.of(df.sparkSession)
    fits_in_task = (
        histogram.count <= max_rows
        or counts.groupBy(key).count().filter(f"count > {max_rows}").isEmpty()
    )
    bounds = (_clip_in_memory if fits_in_task else _clip_distributed)(
        counts, key, sigmas
    )

    # Offset by the lowest retained value to keep the sums small and avoid precision loss.
    inlier_freq = f"if({_WITHIN_BOUNDS}, frequency, 0)"
    count = f"sum({inlier_freq})"
    offset_sum, offset_sum_sq = (
        f"sum({inlier_freq} * pow(value - low, {power}))" for power in (1, 2)
    )
    return (
        join_lookup(counts, bounds, [key])
        .groupBy(key)
        .agg(
            *alias_exprs(
                kept_count=count,
                removed_count=f"sum(frequency) - {count}",
                passes="max(passes)",
                mean=f"max(low) + {offset_sum} / {count}",
                deviation=f"sqrt({safe_divide(f'{offset_sum_sq} - pow({offset_sum}, 2) / {count}', f'{count} - 1')})",
                maximum=f"max(if({_WITHIN_BOUNDS}, value, NULL))",
            )
        )
    )


def compute_clip_bounds(
    count: int, total: int, sum_sq: int, sigmas: int
) -> tuple[int, int]:
    """Return the inclusive integer range within ``sigmas`` sample standard deviations of the mean."""
    scaled_margin = isqrt(
        sigmas**2 * count * (count * sum_sq - total**2) // max(count - 1, 1)
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_in_memory(counts: DataFrame, key: str, sigmas: int) -> DataFrame:
    """Run all passes for a key in one task. Each histogram must fit in memory."""

    def clip_group(group: pa.Table) -> pa.Table:
        bins, passes = (
            list(zip(group["value"].to_pylist(), group["frequency"].to_pylist())),
            0,
        )
        while True:
            power_sums = (
                sum(freq * value**power for value, freq in bins) for power in range(3)
            )
            low, high = compute_clip_bounds(*power_sums, sigmas)
            inliers = [(value, freq) for value, freq in bins if low <= value <= high]
            if len(inliers) == len(bins):
                break
            bins, passes = inliers, passes + 1
        bounds = {"low": [min(bins)[0]], "high": [max(bins)[0]], "passes": [passes]}
        return pa.table({key: group[key][:1], **bounds})

    key_type = counts.schema[key].dataType.simpleString()
    return counts.groupBy(key).applyInArrow(
        clip_group, f"{key} {key_type}, {_BOUNDS_SCHEMA}, passes long"
    )


def _clip_distributed(counts: DataFrame, key: str, sigmas: int) -> DataFrame:
    """Run each pass as a distributed aggregation, supporting histograms of any size."""

    @arrow_udf(_BOUNDS_SCHEMA)
    def compute_bounds_udf(
        count: pa.Array, total: pa.Array, sum_sq: pa.Array
    ) -> pa.Array:
        power_sums = zip(
            *(map(int, column.to_pylist()) for column in (count, total, sum_sq))
        )
        ranges = [
            dict(zip(("low", "high"), compute_clip_bounds(*group, sigmas)))
            for group in power_sums
        ]
        return pa.array(ranges, pa.struct({"low": pa.int64(), "high": pa.int64()}))

    decimal_freq = "CAST(frequency AS decimal(19,0))"
    remaining = counts.selectExpr("*", "0L AS passes")
    while True:
        stats = remaining.groupBy(key, "passes").agg(
            *alias_exprs(
                count="sum(frequency)",
                total=f"sum({decimal_freq} * value)",
                squares=f"sum({decimal_freq} * value * value)",
                least="min(value)",
                most="max(value)",
            )
        )
        has_outliers = "least < allowed.low OR most > allowed.high"
        bounds = measure(
            stats.withColumn(
                "allowed", compute_bounds_udf("count", "total", "squares")
            ).selectExpr(
                key,
                "greatest(allowed.low, least) AS low",
                "least(allowed.high, most) AS high",
                f"passes + int({has_outliers}) AS passes",
                f"{has_outliers} AS cut",
            ),
            cutting="count_if(cut)",
        )
        if not bounds.figures["cutting"]:
            return bounds.rows.drop("cut")
        remaining = join_lookup(counts, bounds, [key]).filter(_WITHIN_BOUNDS)
