"""Test that skew-aware operators match the equivalent standard Spark operations."""

import pytest

from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from tripmart.limits import BROADCAST_BYTES
from tripmart.operators.joins import join_lookup, join_sparse_lookup, prefilter_by_keys
from tripmart.operators.materialize import collect_if_small, measure
from tripmart.operators.ordering import (
    BLOCK_COLUMN,
    OrderedGroups,
    following,
    group_sum,
    exclusive_running_max,
    previous,
    exclusive_running_sum,
    with_rank,
)
from tripmart.session import override_conf

ROWS = 900


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key and a third have key 1."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id % 100 + 2 END AS key"
    return spark.range(ROWS).selectExpr(
        key_expr, "id", "nullif(hash(id) % 50, 0) AS value"
    )


def max_partition_size(df) -> int:
    partition_sizes_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(size for _, size in partition_sizes_df.collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_group_scans_match_window_functions(skewed, cluster_routes, keys):
    groups = OrderedGroups.of(skewed, keys, ["id"])
    scanned = groups.scan(
        before=previous("id"),
        after=following("id"),
        running=exclusive_running_sum("value"),
        record=exclusive_running_max("value"),
        overall=group_sum("value"),
    )

    partition_by = "PARTITION BY key" if keys else ""
    preceding_window = f"OVER ({partition_by} ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = skewed.selectExpr(
        "*",
        f"lag(id) OVER ({partition_by} ORDER BY id) AS before",
        f"lead(id) OVER ({partition_by} ORDER BY id) AS after",
        f"coalesce(sum(value) {preceding_window}, 0) AS running",
        f"max(value) {preceding_window} AS record",
        f"sum(value) OVER ({partition_by}) AS overall",
    )
    assert_same_rows(scanned.rows(), expected)
    assert max(
        collect_sorted_rows(groups.split.groupBy(BLOCK_COLUMN).count(), "count")
    ) < (ROWS // 5,)


def test_distributed_rank_assigns_same_rank_to_ties(skewed, cluster_routes):
    df = skewed.dropna(subset="value")
    expected = df.selectExpr("*", "rank() OVER (ORDER BY value DESC) AS place")
    assert_same_rows(with_rank(measure(df), "value", "place"), expected)


def test_large_lookup_join_spreads_skewed_keys_across_partitions(
    spark, skewed, cluster_routes
):
    lookup_df = skewed.filter("key IS NULL OR key < 50").groupBy("key").count()
    joined_df = join_lookup(skewed, lookup_df, ["key"], "left")

    count_expr = "if(key >= 50, NULL, count(*) OVER (PARTITION BY key)) AS count"
    assert_same_rows(joined_df, skewed.selectExpr("*", count_expr))
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max_partition_size(joined_df) < ROWS // 4


def test_small_lookup_uses_broadcast_join_without_shuffle(spark, skewed):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(
            join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    with override_conf(spark, {BROADCAST_BYTES.setting: 1_600}):
        filtered_df = prefilter_by_keys(spark.range(20_000), spark.range(500), ["id"])
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(500))
    assert len(ids) < 1_000


def test_only_small_results_are_collected(spark):
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_lookup_join_matches_standard_lookup_join(spark, how):
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key", "id AS value")
    lookup_df = df.filter("value % 50 = 0").toDF("key", "found")
    with override_conf(spark, {BROADCAST_BYTES.setting: 200}):
        actual = collect_sorted_rows(join_sparse_lookup(df, lookup_df, ["key"], how))
    assert actual == collect_sorted_rows(join_lookup(df, lookup_df, ["key"], how))
