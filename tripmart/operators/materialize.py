"""Materialize DataFrames to storage that survives executor loss, and measure their size."""

from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripmart.functions.measures import total
from tripmart.functions.sql import alias_exprs
from tripmart.limits import LARGE_DATA_BYTES
from tripmart.session import scratch_folder, ensure_checkpoint_dir

# Parquet's default 1 MB dictionary overflows at 8,000 long IDs and falls back to plain encoding.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
}


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count and size, for choosing an execution strategy."""

    rows: DataFrame
    count: int
    size: int
    figures: dict[str, Any] = field(default_factory=dict)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared scratch directory.

    Compared with ``materialize``, this uses less space, enables column pruning, and resets the
    size estimates, which each join in an iterative algorithm would otherwise square.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(rows: DataFrame, **figures: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed by the next action on the returned DataFrame."""
    observation = Observation()
    return rows.observe(observation, *alias_exprs(**figures)), observation


def measure(rows: DataFrame, **figures: str) -> MaterializedFrame:
    """Materialize the DataFrame, collecting row count, size and extra metrics in the same pass."""
    rows, observation = observe_metrics(
        rows, _count="count(*)", _size=estimate_size_sql(rows.schema), **figures
    )
    materialized = materialize(rows)
    metrics = observation.get
    return MaterializedFrame(
        materialized, metrics.pop("_count"), metrics.pop("_size"), metrics
    )


def get_input_file_bytes(rows: DataFrame, file_format: str) -> int:
    """Return the total input file size, or 0 if the plan also reads another type of source."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {}
    for source in map(sources.apply, range(sources.size())):
        node_name = source.nodeName()
        if (
            node_name == "LogicalRelation"
            and source.relation().toString() == file_format
        ):
            sizes[source.semanticHash()] = source.relation().sizeInBytes()
        elif node_name not in ("LocalRelation", "Range"):
            return 0
    return sum(sizes.values())


def has_large_parquet_input(rows: DataFrame) -> bool:
    """Check for large Parquet input, which is expensive to shuffle but cheap to rescan."""
    return get_input_file_bytes(rows, "parquet") > LARGE_DATA_BYTES.of(
        rows.sparkSession
    )


def estimate_size_sql(schema: StructType) -> str:
    """Build a SQL aggregate estimating in-memory bytes for numeric, string, struct and array data."""
    return total(
        " + ".join(
            _value_size_sql(column.dataType, f"`{column.name}`") for column in schema
        )
    )


def _value_size_sql(data_type: DataType, expr: str) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_sql(subfield.dataType, f"{expr}.`{subfield.name}`")
            for subfield in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql(data_type.elementType, "item")
        return f"16 + coalesce(aggregate({expr}, 0L, (bytes, item) -> bytes + {element_size}), 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    return "16"


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect to an Arrow table if there are at most ``max_rows`` rows; otherwise return ``None``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def from_records(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
