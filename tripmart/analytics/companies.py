"""Entity resolution for company names."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import metrics, money_rollup, total
from tripmart.functions.sql import alias_exprs
from tripmart.functions.text import normalize_name_column
from tripmart.functions.trips import IS_CLEAN
from tripmart.operators.graphs.components import connected_components
from tripmart.operators.joins import join_lookup, shuffle_join
from tripmart.operators.materialize import materialize
from tripmart.operators.similarity import find_fuzzy_match_edges
from tripmart.sources.inputs import read_trips

_MOST_FREQUENT_SPELLING = "min(struct(-trip_count, company)).company"


def canonicalize_company_names(trips_df: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant, ignoring case, accents and punctuation."""
    variants_df = materialize(
        trips_df.filter("company IS NOT NULL")
        .groupBy("company")
        .count()
        .select(
            "company",
            normalize_name_column("company").alias("name_key"),
            *alias_exprs(trip_count="count")
        )
    )
    canonical_df = variants_df.groupBy("name_key").agg(
        *alias_exprs(
            canonical_name=_MOST_FREQUENT_SPELLING, canonical_trips=total("trip_count")
        )
    )
    return join_lookup(variants_df, canonical_df, ["name_key"])


def cluster_company_names(trips_df: DataFrame) -> DataFrame:
    """Cluster company names by fuzzy matching and compute each cluster's size and revenue.

    Clusters are connected components of names within a case-insensitive edit distance of two.
    """
    variants_df = materialize(
        trips_df.filter("company != ''")
        .groupBy("company")
        .agg(
            *alias_exprs(
                trip_count="count(*)", **metrics("total_revenue", only=IS_CLEAN)
            )
        )
        .selectExpr(
            "*", "lower(company) AS text", "monotonically_increasing_id() AS node"
        )
    )
    components_df = connected_components(
        find_fuzzy_match_edges(variants_df.selectExpr("node AS id", "text"))
    )
    members_df = shuffle_join(variants_df, components_df, ["node"], "left").selectExpr(
        "company", "trip_count", "total_revenue", "coalesce(root, node) AS cluster"
    )
    clusters_df = members_df.groupBy("cluster").agg(
        *alias_exprs(
            cluster_name=_MOST_FREQUENT_SPELLING,
            cluster_size="count(*)",
            cluster_revenue=money_rollup("total_revenue"),
        )
    )
    return join_lookup(members_df, clusters_df, ["cluster"]).drop(
        "total_revenue", "cluster"
    )


def company_name_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical company name for each case, spacing, accent or punctuation variant."""
    return canonicalize_company_names(read_trips(spark, data_dir))


def company_name_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelled company names and return each company's revenue across all variants."""
    return cluster_company_names(read_trips(spark, data_dir))
