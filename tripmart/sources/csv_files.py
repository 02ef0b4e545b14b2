"""Sorted CSV files for spreadsheets and dashboards: UTF-8, a header, quotes escaped by doubling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tripmart.functions.sql import any_of
from tripmart.limits import SMALL_FILE_BYTES, TASK_ROWS
from tripmart.operators.materialize import observe_metrics
from tripmart.operators.ordering import (
    BLOCK_COLUMN,
    OrderedGroups,
    exclusive_running_sum,
)
from tripmart.schemas import DOUBLE, STRING
from tripmart.sources.files import Folder

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFile:
    path: str
    schema: StructType
    rows: int
    size: int
    has_line_breaks: bool


def write_csv(
    rows: DataFrame,
    order: Sequence[str],
    folder: str,
    name: str,
    max_rows: int | None = None,
) -> CsvFile:
    """Write a single sorted CSV file, atomically replacing any existing one.

    ``order`` lists the sort columns, each with an optional ``DESC`` suffix. Tasks sort and encode
    range partitions, and the part files are then concatenated as bytes. If ``max_rows`` shows that
    the data fits in a single task, the range shuffle is skipped.
    """
    spark = rows.sparkSession
    sort_cols = [
        desc(c.removesuffix(" DESC")) if c.endswith(" DESC") else c for c in order
    ]
    if max_rows is not None and max_rows <= TASK_ROWS.of(spark):
        sorted_df = rows.coalesce(1).sortWithinPartitions(*sort_cols)
    else:
        sorted_df = rows.orderBy(*sort_cols)
    newline_checks = [
        rf"{field.name} RLIKE r'[\r\n]'"
        for field in rows.schema
        if field.dataType == STRING
    ]
    sorted_df, observation = observe_metrics(
        sorted_df,
        count="count(*)",
        broken=f"count_if({any_of(['false', *newline_checks])})",
    )
    output_exprs = [
        _to_plain_notation(f.name) if f.dataType == DOUBLE else f.name
        for f in rows.schema
    ]

    target = Folder(spark, folder)
    with target.workspace() as temp_dir:
        sorted_df.selectExpr(*output_exprs).write.csv(
            target / temp_dir, lineSep="\n", **_CSV_OPTIONS
        )
        parts = sorted(target.names(f"{temp_dir}/part-*"), key=_parse_task_number)
        header = ",".join(rows.columns) + "\n"
        target.concatenate(
            name, header, [target / f"{temp_dir}/{part}" for part in parts]
        )
    row_count, multiline_count = observation.get.values()
    return CsvFile(
        target / name, rows.schema, row_count, target.size(name), multiline_count > 0
    )


def _to_plain_notation(column: str) -> str:
    """Build SQL that formats a double without scientific notation, preserving its digits."""
    text = f"string({column})"
    digits = f"regexp_replace({text}, '[-.]|0*E.*', '')"
    point_pos = f"(int(substring_index({text}, 'E', -1)) + 1)"
    small_value = f"concat('0.', repeat('0', -{point_pos}), {digits})"
    fraction = (
        f"if(length({digits}) > {point_pos}, substr({digits}, {point_pos} + 1), '0')"
    )
    large_value = f"concat(rpad({digits}, {point_pos}, '0'), '.', {fraction})"
    expanded = f"concat(if({column} < 0, '-', ''), if({point_pos} > 0, {large_value}, {small_value}))"
    return f"if(contains({text}, 'E'), {expanded}, {text}) AS {column}"


def _parse_task_number(part_name: str) -> int:
    return int(part_name.split("-")[1])


def read_csv(spark: SparkSession, file: CsvFile) -> DataFrame:
    """Read a written CSV file. Null and empty strings are indistinguishable; both read as empty."""
    return _scan(spark, file).fillna("")


def read_numbered_csv(spark: SparkSession, file: CsvFile) -> DataFrame:
    """Read a file like ``read_csv``, adding each record's 1-based position as ``line_no``."""
    row_id = "monotonically_increasing_id()"
    if _is_single_split(spark, file):
        return _scan(spark, file).selectExpr("*", f"{row_id} + 1 AS line_no").fillna("")
    records = _scan(spark, file).selectExpr(
        "*", f"_metadata.file_block_start AS {BLOCK_COLUMN}", f"{row_id} AS _place"
    )
    numbered = (
        OrderedGroups([], ["_place"], split=records)
        .scan(_earlier=exclusive_running_sum("1"))
        .rows()
    )
    return numbered.selectExpr(*file.schema.names, "_earlier + 1 AS line_no").fillna("")


def _is_single_split(spark: SparkSession, file: CsvFile) -> bool:
    """Return whether the file is small or has quoted line breaks, which make it unsplittable."""
    return file.has_line_breaks or file.size <= SMALL_FILE_BYTES.of(spark)


def _scan(spark: SparkSession, file: CsvFile) -> DataFrame:
    single_split = _is_single_split(spark, file)
    return spark.read.csv(
        file.path,
        file.schema,
        header=True,
        lineSep="\n",
        multiLine=single_split,
        **_CSV_OPTIONS,
    )
