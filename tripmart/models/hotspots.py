"""Clustering of pickup locations to suggest taxi stand sites."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.functions.trips import IS_CLEAN
from tripmart.models.clustering import k_means
from tripmart.sources.inputs import read_trips


def find_pickup_hotspots(trips: DataFrame, num_hotspots: int = 12) -> DataFrame:
    """Assign each pickup point to one of ``num_hotspots`` centroids using weighted k-means.

    Many trips share a pickup point, so clustering runs on distinct points weighted by trip count.
    """
    points = (
        trips.filter(IS_CLEAN)
        .select(
            *alias_exprs(
                latitude="pickup_centroid_latitude",
                longitude="pickup_centroid_longitude",
            )
        )
        .dropna()
        .groupBy("latitude", "longitude")
        .agg(*alias_exprs(pickups="count(*)", point="array(latitude, longitude)"))
    )
    return k_means(points, num_hotspots, "pickups").selectExpr(
        "latitude",
        "longitude",
        "pickups",
        "cluster AS hotspot",
        "centre[0] AS centre_latitude",
        "centre[1] AS centre_longitude",
    )


def pickup_hotspots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve candidate taxi stand locations and the pickup points assigned to each."""
    return find_pickup_hotspots(read_trips(spark, data_dir))
