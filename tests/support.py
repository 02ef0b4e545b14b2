"""Helpers for building small test inputs and comparing results against reference SQL."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import limits
from tripmart.operators.materialize import from_records
from tripmart.schemas import LONG, MONEY, TIMESTAMP, TRIP_FIELDS, build_schema
from tripmart.session import override_conf
from tripmart.sources.inputs import INPUT_FIELDS, from_typed

# Lowered thresholds that force a few hundred rows through the code paths meant for billions.
LARGE_SCALE_CONF = {
    limits.TASK_ROWS.setting: 4,
    limits.BROADCAST_BYTES.setting: 0,
    limits.SMALL_TABLE_ROWS.setting: 0,
    limits.DATE_PARTITION_BYTES.setting: 0,
    limits.LARGE_DATA_BYTES.setting: 0,
    limits.SMALL_FILE_BYTES.setting: 0,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# A valid Wednesday morning trip in the raw source format.
DEFAULT_RECORD = {
    "trip_id": "t1",
    "taxi_id": "cab1",
    "trip_start_timestamp": "2025-12-03T08:15:00.000",
    "trip_end_timestamp": "2025-12-03T08:30:00.000",
    "trip_seconds": "900",
    "trip_miles": "4",
    "pickup_community_area": "8",
    "dropoff_community_area": "32",
    "fare": "10.00",
    "tips": "2.00",
    "tolls": "0",
    "extras": "1",
    "trip_total": "13.00",
    "payment_type": "Cash",
    "company": "Company 1",
    "pickup_centroid_latitude": "41.90",
    "pickup_centroid_longitude": "-87.63",
    "dropoff_centroid_latitude": "41.88",
    "dropoff_centroid_longitude": "-87.62",
}

_FIELD_ALIASES = {
    "start": "trip_start_timestamp",
    "end": "trip_end_timestamp",
    "pickup": "pickup_community_area",
    "dropoff": "dropoff_community_area",
}


def sample_dir(scale: str) -> str:
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(base_dir) / scale)


def record(trip_id: str | None = "t1", **changes) -> dict:
    """Build a raw source record. If ``start`` is given, ``end`` defaults to the same value."""
    if "start" in changes:
        changes.setdefault("end", changes["start"])
    overrides = {
        _FIELD_ALIASES.get(name, name): value for name, value in changes.items()
    }
    return {**DEFAULT_RECORD, "trip_id": trip_id, **overrides}


def trip(trip_id: str | None = "t1", **changes) -> dict:
    """Build a ``record`` and cast its values to the trip schema types."""
    return {
        name: _cast_field(name, value)
        for name, value in record(trip_id, **changes).items()
    }


def _cast_field(name: str, value):
    data_type = TRIP_FIELDS.get(name)
    if value is None or data_type is None:
        return value
    if data_type == TIMESTAMP:
        return datetime.fromisoformat(str(value))
    if data_type == MONEY:
        return Decimal(str(value))
    return {"string": str, "int": int, "double": float}[data_type.simpleString()](value)


def staged(spark: SparkSession, *trips: dict) -> DataFrame:
    return from_typed(
        from_records(spark, list(trips), build_schema({**TRIP_FIELDS, "load_no": LONG}))
    )


def create_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return from_records(spark, rows, build_schema(INPUT_FIELDS[name]))


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, fields in INPUT_FIELDS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(build_schema(fields))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by double columns last so that rounding differences cannot change the order.
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def physical_plan(df: DataFrame) -> str:
    with override_conf(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = INPUT_FIELDS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding in doubles."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
