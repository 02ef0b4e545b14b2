"""Select a date window from the source and ingest it unchanged as raw page files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.session import scratch_folder
from tripmart.settings import PAGE_SIZE, REPORTING_PERIOD, Period
from tripmart.sources.feed import VALID_START, Feed, TableFeed
from tripmart.sources.inputs import read_feed
from tripmart.sources.pages import (
    PageWriteResult,
    read_page_files,
    split_pages,
    with_fields,
    write_pages,
)

log = logging.getLogger(__name__)

WINDOW_DAYS = 60


def ingest_window(
    feed: Feed,
    folder: str,
    period: Period = REPORTING_PERIOD,
    page_size: int = PAGE_SIZE,
) -> PageWriteResult:
    """Write the period's records as numbered page files. A source error aborts the run."""
    write_result = write_pages(feed.pages(period.start, period.end, page_size), folder)
    log.info(
        "landed %d records on %d pages in %s",
        write_result.records,
        write_result.pages,
        folder,
    )
    return write_result


def probe_window(feed_df: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Count source records by trip start date and flag the dates in the download window.

    The most recent dates are still incomplete, and outlier dates can be years off. A date is
    therefore considered complete if it has at least half the median count, and the window ends
    on the last complete date.
    """
    daily_counts_df = (
        feed_df.selectExpr("record_id", f"date({VALID_START}) AS trip_date")
        .filter("trip_date IS NOT NULL")
        .groupBy("trip_date")
        .agg(*alias_exprs(record_count="count(DISTINCT record_id)"))
    )
    # Unpartitioned windows are safe here: there is one row per date regardless of source size.
    median_count_expr = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY record_count) OVER ()"
    )
    window_end_expr = "max(if(is_complete, trip_date, NULL)) OVER ()"
    return daily_counts_df.selectExpr(
        "*", f"2 * record_count >= {median_count_expr} AS is_complete"
    ).selectExpr(
        "*",
        f"datediff({window_end_expr}, trip_date) BETWEEN 0 AND {window_days - 1} AS in_window",
    )


def ingest_window_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reporting period into page files and return each record's page and position."""
    folder = scratch_folder(spark, "raw")
    ingest_window(TableFeed(read_feed(spark, data_dir)), folder)
    output_cols = ("trip_id", "trip_start_timestamp", "fare", "company")
    raw_records_df = split_pages(read_page_files(spark, folder, required=False))
    return with_fields(raw_records_df, "record_id", *output_cols).selectExpr(
        "bigint(record_id) AS record_id", "page_no", "position", *output_cols
    )


def source_window_probe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source record counts per date, flagging the 60 days up to the last complete date."""
    return probe_window(read_feed(spark, data_dir))
