"""Connected components of a document graph, computed using only joins regardless of size."""

from pyspark.sql import DataFrame

from tripmart.functions.sql import alias_exprs
from tripmart.operators.joins import shuffle_join
from tripmart.operators.materialize import materialize_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. Roots are omitted.

    ``edges`` also has the columns ``node`` and ``root``, with ``root < node``. In each iteration a
    node keeps only the edge to its smallest neighbour (its parent), rewires its other edges to
    that parent, and then points to its grandparent (pointer jumping). The iteration count is
    roughly logarithmic in the longest path. Adaptive query execution handles join skew from
    high-degree roots.
    """
    edges = materialize_to_parquet(edges.distinct())
    while True:
        parents = materialize_to_parquet(
            edges.groupBy("node").agg(*alias_exprs(parent="min(root)"))
        )
        rewired_edges = (
            shuffle_join(edges, parents, ["node"], "inner")
            .filter("root != parent")
            .selectExpr("root AS node", "parent AS root", "true AS moved")
        )
        ancestors = parents.toDF("parent", "ancestor")
        shortcut_edges = shuffle_join(
            parents, ancestors, ["parent"], "left"
        ).selectExpr(
            "node",
            "coalesce(ancestor, parent) AS root",
            "ancestor IS NOT NULL AS moved",
        )
        edges = materialize_to_parquet(rewired_edges.distinct().union(shortcut_edges))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
