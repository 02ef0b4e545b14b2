"""Helpers for building small corpora to test the text operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import LARGE_SCALE_CONF, assert_same_table, run_sql
from tripmart.catalog import Query
from tripmart.llm.corpus import TABLES
from tripmart.llm.dedup import exact, jaccard, shards
from tripmart.llm.filters import decontamination
from tripmart.operators.materialize import from_records

# Low thresholds that force a few dozen documents through the code paths designed for billions.
SMALL_LIMITS_CONF = {
    **LARGE_SCALE_CONF,
    "spark.sql.shuffle.partitions": 3,
    exact.TEXTS_PER_BUCKET.setting: 1,
    jaccard.SETS_PER_TREE.setting: 4,
    shards.SHARD_BYTES.setting: 60,
    decontamination.SHARD_BYTES.setting: 400,
}

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "anchor bytes component_id count digest host ids keep_id kept key page path row rule score "
    "shard size spans start toxic tree verdict version"
).split()


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows``, adding any ``CONFLICTING_COLUMNS`` not in ``schema``."""
    struct_type = StructType.fromDDL(schema)
    df = from_records(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    ).coalesce(2)
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{c}`"
            for c in CONFLICTING_COLUMNS
            if c not in struct_type.names
        ),
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words with negligible overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(length)
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(
    spark: SparkSession, query: Query, sql: str, data_dir: str
) -> None:
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(sql, data_dir, TABLES))
