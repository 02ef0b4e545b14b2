"""Bucketed Parquet directories that can be joined on their bucket keys without a shuffle.

Spark stores bucketing metadata in its catalog. Here the caller supplies the bucket spec, and a
catalog entry exists only while Spark needs one, so no metastore is required.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.sources.files import Folder


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a new directory with one file per non-empty hash bucket, sorted by ``keys``."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, format="parquet", path=Folder(spark, path).uri)


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory or directory glob written with the same ``keys`` and ``num_buckets``."""
    with _temporary_table_name(spark) as name:
        location = Folder(spark, path).uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. On exit, drop the table but not its files."""
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
