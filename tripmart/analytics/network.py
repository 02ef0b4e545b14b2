"""Graph analytics with community areas as nodes and trips as edges."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.functions.trips import IS_CLEAN
from tripmart.operators.graphs.communities import find_communities
from tripmart.operators.graphs.pagerank import pagerank
from tripmart.operators.graphs.shortest_paths import shortest_paths
from tripmart.operators.quantiles import build_cumulative_histogram, quantile
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.sources.inputs import read_trips

# Trips between two areas that are shorter than this are treated as meter errors.
MIN_LEG_SECONDS = 60


def _build_trip_edges(trips_df: DataFrame) -> DataFrame:
    return (
        trips_df.filter(IS_CLEAN)
        .dropna(subset=ROUTE_COLUMNS)
        .selectExpr(
            "pickup_community_area source",
            "dropoff_community_area target",
            "trip_seconds",
        )
    )


def _build_weighted_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("source", "target").agg(*alias_exprs(weight="count(*)"))


def compute_zone_pagerank(trips_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each area's PageRank, weighting edges by trip count.

    ``damping`` is the probability that a taxi follows a passenger trip at each step.
    """
    return pagerank(_build_weighted_edges(_build_trip_edges(trips_df)), damping).toDF(
        "community_area", "departures", "flow_share"
    )


def compute_shortest_travel_times(trips_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over median trip times, alongside the direct time."""
    edges_df = _build_trip_edges(trips_df).filter(
        f"source != target AND trip_seconds >= {MIN_LEG_SECONDS}"
    )
    median_times_df = (
        build_cumulative_histogram(edges_df, ["source", "target"], "trip_seconds")
        .groupBy("source", "target")
        .agg(*alias_exprs(cost=quantile("trip_seconds", 50)))
    )
    return shortest_paths(median_times_df).selectExpr(
        "source AS from_area",
        "target AS to_area",
        "int(direct) AS direct_seconds",
        "cost AS best_seconds",
        "int(hops) AS leg_count",
    )


def detect_dispatch_districts(trips_df: DataFrame) -> DataFrame:
    """Group areas into districts using modularity-based community detection."""
    return find_communities(
        _build_weighted_edges(_build_trip_edges(trips_df).filter("source != target"))
    ).toDF("community_area", "trip_ends", "district", "modularity")


def zone_flow_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steady-state distribution of taxis across areas to guide fleet placement."""
    return compute_zone_pagerank(read_trips(spark, data_dir))


def zone_travel_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel times for dispatch, including area pairs with no direct trips."""
    return compute_shortest_travel_times(read_trips(spark, data_dir))


def zone_dispatch_districts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into dispatch districts with a high share of internal trips."""
    return detect_dispatch_districts(read_trips(spark, data_dir))
