"""Detection of skewed keys, whose groups are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc

from tripmart.functions.sql import explode_records, alias_exprs, record
from tripmart.limits import TASK_ROWS, get_shuffle_partitions
from tripmart.operators.materialize import observe_metrics

NUM_SPLITS_COLUMN = "_pieces"

# Splits are hash-partitioned, so the load is only balanced with several splits per task.
SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the keys whose row count exceeds the average partition size.

    There are fewer such keys than partitions, which bounds the broadcast size. A hash collision
    may flag a non-skewed key as skewed, but does not affect correctness.
    """

    keys: Sequence[str]
    pieces: DataFrame

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``NUM_SPLITS_COLUMN``, the split count for the row's group (1 if not skewed)."""
        return (
            df.select("*", *_key_hash(self.keys))
            .join(broadcast(self.pieces), "_key_hash", "left")
            .fillna({NUM_SPLITS_COLUMN: 1})
            .drop("_key_hash")
        )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Return the skewed keys, or ``None`` if there are none. Shuffles only pre-aggregated hashes."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key_counts_df, observation = observe_metrics(
        df.groupBy(*_key_hash(keys)).count(), total="sum(count)"
    )
    large_keys_df = key_counts_df.filter(f"count > {TASK_ROWS.of(spark)}").orderBy(
        desc("count")
    )
    candidates = large_keys_df.limit(num_partitions).collect()
    if not candidates:
        return None
    avg_partition_rows = observation.get["total"] / num_partitions
    skewed_records = [
        record(
            _key_hash=f"{key_hash}L",
            **{
                NUM_SPLITS_COLUMN: str(
                    int(SPLITS_PER_TASK * row_count / avg_partition_rows)
                )
            },
        )
        for key_hash, row_count in candidates
        if row_count > avg_partition_rows
    ]
    if not skewed_records:
        return None
    return SkewedKeys(
        keys, spark.range(1, numPartitions=1).select(explode_records(skewed_records))
    )


def _key_hash(keys: Sequence[str]) -> list[Column]:
    return alias_exprs(_key_hash=f"xxhash64({', '.join(keys)})")
