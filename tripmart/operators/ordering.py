"""Skew-tolerant window functions that stay parallel regardless of group size.

A standard window processes each group in a single task. Here, skewed groups are instead
range-partitioned into consecutive blocks. The window is evaluated within each block, then
combined with cross-block results computed from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from tripmart.functions.sql import literal, alias_exprs, safe_divide
from tripmart.limits import TASK_ROWS, get_shuffle_partitions
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import MaterializedFrame, materialize, measure
from tripmart.operators.skew import NUM_SPLITS_COLUMN, SPLITS_PER_TASK, find_skewed_keys

BLOCK_COLUMN = "_block"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """SQL templates for a window function over ``value`` that can be evaluated per block.

    ``over`` is the window expression. It is applied to the rows of each block (``inner``) and to
    the per-block ``summary`` aggregates (``outer``). ``combine`` merges the two results.
    """

    value: str
    over: str
    summary: str
    combine: str


def previous(value: str) -> Scan:
    """Build a ``lag`` scan, which yields null on the first row. ``value`` must be non-null."""
    return Scan(
        value,
        "lag({value}) OVER ({window})",
        "max_by({value}, struct({order}))",
        "coalesce({inner}, {outer})",
    )


def following(value: str) -> Scan:
    """Build a ``lead`` scan, which yields null on the last row. ``value`` must be non-null."""
    return Scan(
        value,
        "lead({value}) OVER ({window})",
        "min_by({value}, struct({order}))",
        "coalesce({inner}, {outer})",
    )


def exclusive_running_sum(value: str) -> Scan:
    """Build a scan for the sum of all preceding rows, or 0 on the first row."""
    return Scan(
        value,
        f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME}), 0)",
        "sum({value})",
        "{inner} + {outer}",
    )


def exclusive_running_max(value: str) -> Scan:
    """Build a scan for the maximum of all preceding values, or null if there are none."""
    return Scan(
        value,
        f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        "max({value})",
        "greatest({inner}, {outer})",
    )


def group_sum(value: str) -> Scan:
    """Build a scan for the sum over the entire group."""
    return Scan(
        value,
        f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        "sum({value})",
        "{outer}",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by the ``order`` columns.

    ``whole`` holds the groups that fit in one task. ``split`` holds the skewed groups, with a
    ``BLOCK_COLUMN`` that increases in sort order. Either is ``None`` if it has no groups.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    split: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame | MaterializedFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect skewed groups and split them into blocks. Without keys, all rows form one group.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with similar group sizes as
        ``sized_by``.
        """
        if not keys and not isinstance(df, MaterializedFrame):
            df = measure(df)
        if isinstance(df, MaterializedFrame):
            if df.count <= TASK_ROWS.of(df.rows.sparkSession):
                return cls(keys, order, whole=df.rows)
            df = df.rows
        if not keys:
            return cls(keys, order, split=_range_partition(df, order))

        skewed_keys = find_skewed_keys(df if sized_by is None else sized_by, keys)
        if skewed_keys is None:
            return cls(keys, order, whole=df)
        marked_df = skewed_keys.mark(df)
        whole_df, split_df = (
            marked_df.filter(f"{NUM_SPLITS_COLUMN} {condition}").drop(NUM_SPLITS_COLUMN)
            for condition in ("= 1", "> 1")
        )
        return cls(keys, order, whole_df, _range_partition(split_df, [*keys, *order]))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per window function."""
        whole_df = split_df = None
        if self.whole is not None:
            window = _window_spec_sql(self.keys, self.order)
            result_exprs = {
                name: scan.over.format(value=scan.value, window=window)
                for name, scan in scans.items()
            }
            whole_df = self.whole.select("*", *alias_exprs(**result_exprs))
        if self.split is not None:
            split_df = self._scan_blocks(scans)
        return replace(self, whole=whole_df, split=split_df)

    def _scan_blocks(self, scans: dict[str, Scan]) -> DataFrame:
        block_keys = [*self.keys, BLOCK_COLUMN]
        block_window = _window_spec_sql(block_keys, self.order)
        cross_block_window = _window_spec_sql(self.keys, [BLOCK_COLUMN])
        summary_exprs = {}
        outer_exprs = {}
        result_exprs = {}
        for name, scan in scans.items():
            summary_col = f"_summary_{name}"
            outer_col = f"_outer_{name}"
            summary_exprs[summary_col] = scan.summary.format(
                value=scan.value, order=", ".join(self.order)
            )
            outer_exprs[outer_col] = scan.over.format(
                value=summary_col, window=cross_block_window
            )
            inner_expr = scan.over.format(value=scan.value, window=block_window)
            result_exprs[name] = scan.combine.format(inner=inner_expr, outer=outer_col)
        blocks_df = (
            self.split.groupBy(*block_keys)
            .agg(*alias_exprs(**summary_exprs))
            .select(*block_keys, *alias_exprs(**outer_exprs))
        )
        return (
            join_lookup(self.split, blocks_df, block_keys)
            .select("*", *alias_exprs(**result_exprs))
            .drop(*outer_exprs)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply ``func`` to ``whole`` and ``split`` separately so it can reuse a scan's shuffle."""
        whole_df, split_df = (
            None if df is None else func(df) for df in (self.whole, self.split)
        )
        return replace(self, whole=whole_df, split=split_df)

    def rows(self) -> DataFrame:
        dfs = [
            df.drop(BLOCK_COLUMN) for df in (self.whole, self.split) if df is not None
        ]
        return reduce(DataFrame.unionByName, dfs)


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep block IDs stable.
    partitioned_df = df.repartitionByRange(
        SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), *order
    )
    return materialize(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {BLOCK_COLUMN}")
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def with_rank(table: MaterializedFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a global rank by descending ``value_col``. Ties share a rank, as in SQL ``rank()``."""
    if table.count <= TASK_ROWS.of(table.rows.sparkSession):
        return table.rows.selectExpr(
            "*", f"rank() OVER (ORDER BY {value_col} DESC) AS {rank_col}"
        )
    value_counts_df = table.rows.groupBy(value_col).agg(*alias_exprs(_ties="count(*)"))
    ranks_df = (
        OrderedGroups.of(value_counts_df, [], [value_col])
        .scan(_below=exclusive_running_sum("_ties"))
        .rows()
        .selectExpr(value_col, f"int({table.count} - _below - _ties + 1) AS {rank_col}")
    )
    return join_lookup(table.rows, ranks_df, [value_col])


def with_shares(df: DataFrame, **shares: str) -> MaterializedFrame:
    """For each ``name=column``, add the row's share of the column total (null if the total is 0)."""
    materialized = measure(
        df, **{name: f"sum({column})" for name, column in shares.items()}
    )
    share_exprs = {
        name: safe_divide(column, literal(materialized.figures[name]))
        for name, column in shares.items()
    }
    return replace(
        materialized, rows=materialized.rows.select("*", *alias_exprs(**share_exprs))
    )
