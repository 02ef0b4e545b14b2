"""Staging of raw pages into typed, deduplicated trips with outlier flags."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import alias_exprs, null_safe_isin
from tripmart.limits import LARGE_DATA_BYTES
from tripmart.operators.dedup import deduplicate, deduplicate_wide_rows
from tripmart.operators.joins import shuffle_join
from tripmart.operators.materialize import (
    COMPACT_PARQUET_OPTIONS,
    get_input_file_bytes,
    observe_metrics,
    materialize_to_parquet,
)
from tripmart.schemas import (
    INT,
    LONG,
    STAGING,
    STRING,
    STRING_FIELDS,
    STRING_MAP,
    TableSpec,
)
from tripmart.session import scratch_folder
from tripmart.settings import OUTLIER_LIMITS, OutlierLimits
from tripmart.sources.feed import VALID_START
from tripmart.sources.inputs import from_text, read_page_archive
from tripmart.sources.pages import (
    raw_records,
    read_page_files,
    split_pages,
    unpack_archive,
)
from tripmart.sources.stored_table import Metrics, StoredTable

log = logging.getLogger(__name__)

RAW_RECORDS = TableSpec(
    "raw_records",
    {
        "page_no": LONG,
        "position": INT,
        **dict.fromkeys(STRING_FIELDS, STRING),
        "extra_fields": STRING_MAP,
    },
    ("page_no", "position"),
)

# Pages that need to be refetched. A page is removed once it is parsed successfully.
UNREADABLE_PAGES = TableSpec("unreadable_pages", {"page_no": LONG}, ("page_no",))

# Staging tracks which buckets contain an unreadable page, so only those buckets are reparsed.
_PAGE_BUCKET_EXPR = "pmod(page_no, 16384)"

# Each page is parsed by one task, so with fewer pages a shuffle is needed to parallelize casting.
_PAGE_COUNT_THRESHOLD = 8


@dataclass(frozen=True)
class StagingReport:
    """Metrics for a staging run. Records may be double-counted if Spark retries a task."""

    records: int
    unreadable_pages: int
    trips: int
    outliers: int
    latest_start: datetime | None

    @property
    def duplicates_removed(self) -> int:
        return self.records - self.trips


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the page numbers of malformed pages, which yield no records."""
    return split_pages(pages).filter("NOT readable").select("page_no")


def stage_records(
    records: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Keep each trip's first record in page order, cast its fields and flag outliers.

    Large pages are parsed once and materialized to Parquet, so only duplicated trips are shuffled.
    """
    order_by = ["page_no", "position"]
    if _has_large_pages(records):
        typed_records = materialize_to_parquet(
            from_text(records, limits), **COMPACT_PARQUET_OPTIONS
        )
        return deduplicate_wide_rows(typed_records, ["trip_id"], order_by)
    return from_text(deduplicate(records, ["trip_id"], order_by), limits)


def _has_large_pages(records: DataFrame) -> bool:
    """Check both total and average page size, as many small pages would produce many tiny files."""
    size = get_input_file_bytes(records, "binaryFile")
    threshold = LARGE_DATA_BYTES.of(records.sparkSession)
    return size > threshold * _PAGE_COUNT_THRESHOLD and size > threshold * len(
        records._jdf.inputFiles()
    )


def stage_pages(
    pages: DataFrame,
    write: Callable[..., Metrics],
    unreadable: StoredTable,
    limits: OutlierLimits = OUTLIER_LIMITS,
) -> StagingReport:
    """Stage trips using the given ``StoredTable`` write method, and record unreadable pages."""

    def write_trips(records: DataFrame) -> Metrics:
        return write(stage_records(records, limits), outliers=total("is_outlier"))

    metrics = _write_records(pages, write_trips, unreadable)
    report = StagingReport(trips=metrics.pop("rows"), **metrics)
    log.info(
        "staged %d trips: %d duplicates removed, %d outliers flagged",
        report.trips,
        report.duplicates_removed,
        report.outliers,
    )
    return report


def stage_folder(
    folder: str,
    staging: StoredTable,
    unreadable: StoredTable,
    limits: OutlierLimits = OUTLIER_LIMITS,
) -> StagingReport:
    """Overwrite the staging table from a folder of page files. Raises if there are no pages."""
    return stage_pages(
        read_page_files(staging.spark, folder), staging.replace, unreadable, limits
    )


def compact_pages(
    pages: DataFrame, raw_table: StoredTable, unreadable: StoredTable
) -> int:
    """Overwrite a ``RAW_RECORDS`` table from the pages; return the unreadable page count."""
    return _write_records(pages, raw_table.replace, unreadable)["unreadable_pages"]


def _write_records(
    pages: DataFrame, write: Callable[[DataFrame], Metrics], unreadable: StoredTable
) -> Metrics:
    """Write the pages' records, collecting page and record metrics in the same pass."""
    page_aggs = {"groups": f"collect_set(if(readable, NULL, {_PAGE_BUCKET_EXPR}))"}
    record_aggs = {"records": "count(*)", "latest_start": f"max({VALID_START})"}
    parsed = split_pages(pages)
    observed_pages, page_observation = observe_metrics(parsed, **page_aggs)
    records, record_observation = observe_metrics(
        raw_records(observed_pages), **record_aggs
    )
    write_metrics = write(records)
    # Spark drops the observations of a stage that yields no rows, so fall back to querying the pages.
    if write_metrics["rows"]:
        read_metrics = record_observation.get
        buckets = page_observation.get["groups"]
        candidates = (
            pages.filter(null_safe_isin(_PAGE_BUCKET_EXPR, buckets))
            if buckets
            else None
        )
    else:
        read_metrics = (
            raw_records(parsed).agg(*alias_exprs(**record_aggs)).first().asDict()
        )
        candidates = pages
    return {
        **write_metrics,
        **read_metrics,
        "unreadable_pages": _update_unreadable_pages(pages, candidates, unreadable),
    }


def _update_unreadable_pages(
    pages: DataFrame, candidates: DataFrame | None, table: StoredTable
) -> int:
    """Update the table's entries for ``pages``, of which only ``candidates`` can be unreadable."""
    table.create()
    if candidates is None and not table.snapshot().segments:
        return 0
    pages_to_refetch = shuffle_join(table.read(), pages, ["page_no"], "left_anti")
    if candidates is not None:
        pages_to_refetch = pages_to_refetch.union(unreadable_pages(candidates))
    count = table.replace(pages_to_refetch.hint("rebalance"))["rows"]
    if count:
        log.warning(
            "%d unreadable pages need fetching again; see %s", count, table.folder.path
        )
    return count


def stage_raw_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and stage the archived pages, returning one typed row per trip with outlier flags."""
    root = scratch_folder(spark, "staging")
    unpack_archive(read_page_archive(spark, data_dir), f"{root}/raw")
    staging = StoredTable(spark, root, STAGING)
    stage_folder(f"{root}/raw", staging, StoredTable(spark, root, UNREADABLE_PAGES))
    return staging.read().drop("extra_fields")


def compact_raw_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all raw records into one untyped columnar table, with page number and position."""
    root = scratch_folder(spark, "raw")
    raw_table, unreadable = (
        StoredTable(spark, root, spec) for spec in (RAW_RECORDS, UNREADABLE_PAGES)
    )
    compact_pages(read_page_archive(spark, data_dir), raw_table, unreadable)
    extra_keys = "array_join(sort_array(array_distinct(map_keys(extra_fields))), ',')"
    return (
        raw_table.read()
        .select("*", *alias_exprs(extra_keys=extra_keys))
        .drop("extra_fields")
    )
