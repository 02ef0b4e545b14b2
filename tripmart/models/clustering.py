"""Weighted k-means clustering on the ``point`` array column."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tripmart.functions.sql import literal
from tripmart.operators.materialize import materialize, measure

MAX_ATTEMPTS = 20
MAX_ITERATIONS = 300

_POINTS_PER_TASK = 100_000


def k_means(points: DataFrame, k: int, weight_col: str) -> DataFrame:
    """Assign points to the nearest of ``k`` centroids, adding ``cluster`` (1-based) and ``centre``.

    With at most ``k`` distinct points, each gets its own cluster. Raises ``RuntimeError`` if no
    attempt converges to ``k`` non-empty clusters.
    """
    table = measure(points)
    distinct_points = table.rows.select("point").distinct().take(k + 1)
    if len(distinct_points) <= k:
        cluster_expr = f"int(array_position({_points_to_sql_array(sorted(row.point for row in distinct_points))}, point))"
        return table.rows.selectExpr(
            "*", f"{cluster_expr} AS cluster", "point AS centre"
        )

    # Initialization depends on partitioning and row order, so derive both from the data alone.
    partitioned = table.rows.repartition(table.count // _POINTS_PER_TASK + 1, "point")
    vectors = materialize(partitioned.sortWithinPartitions("point", weight_col))
    vectors = vectors.withColumn("features", array_to_vector("point"))
    # Lloyd's algorithm can leave a cluster empty or converge slowly, so retry with a new seed.
    for seed in range(MAX_ATTEMPTS):
        estimator = KMeans(
            k=k, weightCol=weight_col, seed=seed, tol=1e-9, maxIter=MAX_ITERATIONS
        )
        model = estimator.fit(vectors)
        converged = model.summary.numIter < MAX_ITERATIONS
        if converged and sum(size > 0 for size in model.summary.clusterSizes) == k:
            centroid_expr = (
                f"{_points_to_sql_array(model.clusterCenters())}[prediction]"
            )
            return model.transform(vectors).selectExpr(
                *points.columns,
                "prediction + 1 AS cluster",
                f"{centroid_expr} AS centre",
            )
    raise RuntimeError(
        f"k-means did not settle on {k} clusters in {MAX_ATTEMPTS} attempts"
    )


def _points_to_sql_array(points: Iterable[Iterable[float]]) -> str:
    arrays = (
        f"array({', '.join(literal(float(x)) for x in point)})" for point in points
    )
    return f"CAST(array({', '.join(arrays)}) AS array<array<double>>)"
