"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame

from tripmart.functions.sql import explode_records, alias_exprs, record
from tripmart.limits import TASK_ROWS
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import MaterializedFrame, from_records, measure
from tripmart.schemas import LONG, build_schema


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node ID in its component.

    ``edges`` must have two columns of node IDs. Root nodes are omitted from the result.
    """
    current_edges = _canonicalize_edges(edges.toDF("a", "b"))
    while current_edges.count > TASK_ROWS.of(edges.sparkSession):
        next_edges = _small_star(_large_star(current_edges.rows).rows)
        if (
            next_edges.figures == current_edges.figures
            and next_edges.rows.subtract(current_edges.rows).isEmpty()
        ):
            return next_edges.rows.toDF("node", "root")
        current_edges = next_edges
    return _union_find(current_edges.rows)


def _canonicalize_edges(edges: DataFrame) -> MaterializedFrame:
    """Orient edges from ``high`` to ``low`` node ID, dropping self-loops and duplicates."""
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return measure(
        oriented.distinct(), checksum="bit_xor(xxhash64(high, low))", links="count(*)"
    )


def _large_star(edges: DataFrame) -> MaterializedFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directions = [record(node="high", other="low"), record(node="low", other="high")]
    min_neighbours = (
        edges.select(explode_records(directions))
        .groupBy(*alias_exprs(low="node"))
        .agg(*alias_exprs(lowest="min(least(node, other))"))
    )
    return _canonicalize_edges(
        join_lookup(edges, min_neighbours, ["low"]).selectExpr(
            "high AS a", "lowest AS b"
        )
    )


def _small_star(edges: DataFrame) -> MaterializedFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(*alias_exprs(lowest="min(low)"))
    rewired = join_lookup(edges, min_neighbours, ["high"]).selectExpr(
        "explode(array(high, low)) a", "lowest b"
    )
    return _canonicalize_edges(rewired)


def _union_find(edges: DataFrame) -> DataFrame:
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for high, low in edges.collect():
        root, other_root = sorted((find(high), find(low)))
        if root != other_root:
            parent[other_root] = root
    labels = [{"node": node, "root": find(node)} for node in parent]
    return from_records(
        edges.sparkSession, labels, build_schema({"node": LONG, "root": LONG})
    )
