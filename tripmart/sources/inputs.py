"""Readers for the four input tables, each a Parquet file or folder named ``NAME.parquet``.

``trips``       existing typed trips; ``trip_id`` is unique and non-null
``trip_loads``  incremental staging batches, numbered by ``load_no``; ids are unique per batch
``trip_feed``   raw source records with string values; ``record_id`` is the arrival order
``raw_pages``   an archive of landed page files: ``page_no`` and the file's text in ``body``
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tripmart.functions.parsing import parse_fields
from tripmart.functions.sql import finite_or_null, alias_exprs
from tripmart.functions.trips import derived_fields
from tripmart.schemas import (
    DOUBLE,
    LOCATION_FIELDS,
    LONG,
    STRING,
    STRING_FIELDS,
    TIMESTAMP,
    TRIP_FIELDS,
    build_schema,
)
from tripmart.settings import OUTLIER_LIMITS, OutlierLimits

INPUT_FIELDS: dict[str, dict[str, DataType]] = {
    "trips": TRIP_FIELDS,
    "trip_loads": {**TRIP_FIELDS, "load_no": LONG},
    "trip_feed": {
        "record_id": LONG,
        "published_at": TIMESTAMP,
        **dict.fromkeys(STRING_FIELDS, STRING),
        **LOCATION_FIELDS,
    },
    "raw_pages": {"page_no": LONG, "body": STRING},
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table does not exist."""
    return spark.read.schema(build_schema(INPUT_FIELDS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_typed(read_input(spark, data_dir, "trips"))


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_typed(read_input(spark, data_dir, "trip_loads"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trip_feed")


def read_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_pages")


def from_typed(
    trips_df: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Stage typed trips: replace NaN and infinity with null, and add the derived columns."""
    exprs = {
        name: finite_or_null(name)
        for name, dtype in TRIP_FIELDS.items()
        if dtype == DOUBLE
    }
    return _stage_trips(trips_df, exprs, limits)


def from_text(raw_df: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS) -> DataFrame:
    """Stage raw records: parse the fields (null if invalid) and add the derived columns."""
    return _stage_trips(raw_df, parse_fields(TRIP_FIELDS), limits)


def _stage_trips(
    df: DataFrame, exprs: dict[str, str], limits: OutlierLimits
) -> DataFrame:
    columns = [name for name in df.columns if name not in LOCATION_FIELDS]
    typed_df = df.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in columns)
    )
    return typed_df.select("*", *alias_exprs(**derived_fields(limits)))
