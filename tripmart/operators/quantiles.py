"""Exact quantiles that, unlike ``percentile``, avoid buffering a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.sql import alias_exprs
from tripmart.operators.materialize import measure
from tripmart.operators.ordering import OrderedGroups, group_sum, exclusive_running_sum


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, for ``quantile`` to aggregate.

    Within each group, ``frequency`` counts occurrences of the value, ``below`` counts smaller
    values and ``values`` counts all non-null values.
    """
    value_counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*alias_exprs(frequency="count(*)"))
    )
    groups = OrderedGroups.of(measure(value_counts_df), keys, [value_col])
    return groups.scan(
        below=exclusive_running_sum("frequency"), values=group_sum("frequency")
    ).rows()


def quantile(value_col: str, percent: int) -> str:
    """Build a SQL aggregate for the nearest-rank percentile of a cumulative histogram.

    Of a group's n values in ascending order, it selects position ceil(n * percent / 100).
    """
    return (
        f"min(if((below + frequency) * 100 >= `values` * {percent}, {value_col}, NULL))"
    )
