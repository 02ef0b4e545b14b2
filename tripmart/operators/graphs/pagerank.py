"""Weighted PageRank by power iteration. Dangling nodes redistribute their rank uniformly."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.functions.measures import total
from tripmart.functions.sql import explode_records, literal, alias_exprs, record
from tripmart.limits import TASK_ROWS
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import collect_if_small, materialize, measure


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return ``node``, ``out_weight`` and PageRank ``share`` for ``source, target, weight`` edges.

    Converges when the L1 change in scores between iterations is at most ``tolerance``.
    """
    spark = edges.sparkSession
    local_edges = collect_if_small(edges, TASK_ROWS.of(spark))
    if local_edges is None:
        return _pagerank_distributed(materialize(edges), damping, tolerance)
    return spark.createDataFrame(_pagerank_in_memory(local_edges, damping, tolerance))


def _pagerank_in_memory(edges: pa.Table, damping: float, tolerance: float) -> pa.Table:
    endpoints = np.stack([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, (source, target) = np.unique(endpoints, return_inverse=True)
    weight = edges["weight"].to_numpy()
    out_weight = np.zeros(len(nodes), weight.dtype)
    np.add.at(out_weight, source, weight)

    transition_prob = damping * weight / out_weight[source]
    uniform = np.ones(len(nodes)) / len(nodes)
    ranks, delta = uniform, np.inf
    while delta > tolerance:
        contributions = np.bincount(target, ranks[source] * transition_prob, len(nodes))
        new_ranks = contributions + (1 - contributions.sum()) * uniform
        ranks, delta = new_ranks, np.abs(new_ranks - ranks).sum()
    return pa.table({"node": nodes, "out_weight": out_weight, "share": ranks})


def _pagerank_distributed(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate on ranks scaled to a mean of 1, so initialization does not need the node count."""
    endpoints = [
        record(node="source", weight="weight"),
        record(node="target", weight="0L"),
    ]
    mean_contribution = (
        f"{literal(damping)} * {total('if(out_weight > 0, rank, 0)')} / count(*)"
    )
    nodes = measure(
        edges.select(explode_records(endpoints))
        .groupBy("node")
        .agg(*alias_exprs(out_weight="sum(weight)", rank="1D")),
        following=mean_contribution,
    )
    out_edges = edges.withColumnRenamed("source", "node")
    while nodes.figures.get("change", np.inf) > tolerance:
        contributions = join_lookup(out_edges, nodes, ["node"]).selectExpr(
            "target", "0L", "0D", f"{literal(damping)} * rank * weight / out_weight"
        )
        teleports = nodes.rows.selectExpr(
            "node",
            "out_weight",
            "rank",
            f"1 - {literal(nodes.figures['following'])} AS gain",
        )
        nodes = measure(
            teleports.union(contributions)
            .groupBy("node")
            .agg(
                *alias_exprs(
                    out_weight="sum(out_weight)", before="sum(rank)", rank="sum(gain)"
                )
            ),
            following=mean_contribution,
            change="avg(abs(rank - before))",
        )
    return nodes.rows.selectExpr("node", "out_weight", f"rank / {nodes.count} AS share")
