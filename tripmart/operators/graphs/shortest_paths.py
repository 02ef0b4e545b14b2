"""All-pairs shortest paths for directed graphs with positive integer costs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.functions.sql import alias_exprs
from tripmart.limits import TASK_ROWS
from tripmart.operators.materialize import collect_if_small, materialize, measure

_NO_PATH = 1 << 61


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable pair of distinct nodes in a ``source, target, cost`` edge list.

    ``cost`` is the minimum path cost, ``hops`` is the fewest edges at that cost, and ``direct``
    is the cost of the direct edge, or null if there is none.
    """
    spark = edges.sparkSession
    local_edges = collect_if_small(edges, TASK_ROWS.of(spark))
    if local_edges is not None:
        endpoints = np.stack(
            [local_edges["source"].to_numpy(), local_edges["target"].to_numpy()]
        )
        nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
        if len(nodes) ** 2 <= TASK_ROWS.of(spark):
            return spark.createDataFrame(
                _floyd_warshall(nodes, endpoint_indices, local_edges["cost"].to_numpy())
            )
    return _bellman_ford(materialize(edges))


def _floyd_warshall(
    nodes: np.ndarray, endpoint_indices: np.ndarray, costs: np.ndarray
) -> pa.Table:
    # Shortest paths have hops < num_nodes, so cost * num_nodes + hops orders by cost, then hops.
    num_nodes = len(nodes)
    direct = np.full((num_nodes, num_nodes), _NO_PATH)
    direct[tuple(endpoint_indices)] = costs.astype(np.int64) * num_nodes + 1
    distances = direct
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])

    pairs = np.nonzero((distances < _NO_PATH) & ~np.eye(num_nodes, dtype=bool))
    return pa.table(
        {
            "source": nodes[pairs[0]],
            "target": nodes[pairs[1]],
            "direct": pa.array(
                direct[pairs] // num_nodes, mask=direct[pairs] == _NO_PATH
            ),
            "cost": distances[pairs] // num_nodes,
            "hops": distances[pairs] % num_nodes,
        }
    )


def _bellman_ford(edges: DataFrame) -> DataFrame:
    """Run distributed Bellman-Ford, extending only paths improved in the previous iteration."""
    next_hops = edges.selectExpr(
        "source AS target", "target AS beyond", "cost AS further"
    )
    metrics = {"improved": "count_if(fresh)"}
    paths = measure(
        edges.selectExpr(
            "source",
            "target",
            "bigint(cost) direct",
            "bigint(cost) cost",
            "1L hops",
            "true fresh",
        ),
        **metrics,
    )
    while paths.figures["improved"]:
        extended = (
            paths.rows.filter("fresh")
            .join(next_hops, "target")
            .filter("source != beyond")
            .selectExpr(
                "source", "beyond", "NULL", "cost + further", "hops + 1", "true"
            )
        )
        paths = measure(
            paths.rows.selectExpr(
                "source", "target", "direct", "cost", "hops", "false AS fresh"
            )
            .union(extended)
            .groupBy("source", "target")
            .agg(
                *alias_exprs(
                    direct="max(direct)", best="min(struct(cost, hops, fresh))"
                )
            )
            .selectExpr("source", "target", "direct", "best.*"),
            **metrics,
        )
    return paths.rows.drop("fresh")
