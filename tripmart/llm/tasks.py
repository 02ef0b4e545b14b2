"""Helpers for running Python in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Text processing needs tens of bytes of memory per input byte.
MAX_SLICE_SIZE = 2 << 20

_ROWS_PER_BATCH = 4096

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at twice the slice size, unless the session already sets a limit.

    Both the JVM and Python buffer several times the batch size, and Spark's default is 64 MB. The
    setting is read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * MAX_SLICE_SIZE)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a tripmart object with its code; return a loader that tasks call to get a copy."""
    payload = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(payload.value)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    sized_by: str = "text",
    size: int = MAX_SLICE_SIZE,
) -> DataFrame:
    """Stream each partition in slices through ``func``, which yields column lists for ``schema``."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk]
            for batch in batches
            for chunk in split_by_size(batch[sized_by], size)
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_by_size(values: pa.Array, size: int) -> list[slice]:
    """Split strings or lists into slices of at most ``size`` bytes or items, plus one value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    ]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group, sorted by ``order_by``, through ``func``, which yields rows of ``schema``.

    Multiple groups share an Arrow batch, so small groups add negligible overhead.
    """
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        groups = groupby(records, lambda record: [record[key] for key in keys])
        results = (result for _, group in groups for result in func(group))
        for batch_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
