"""Streaming monitors for feed data quality and records that arrive too late for incremental loads."""

from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.sql import any_of, literal, alias_exprs
from tripmart.functions.trips import CORE_FIELDS, NON_NEGATIVE_FIELDS
from tripmart.operators.dedup import drop_exact_duplicates
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import measure
from tripmart.operators.ordering import OrderedGroups, exclusive_running_max
from tripmart.plans.marts import sum_by_key
from tripmart.plans.model import refresh
from tripmart.schemas import BOOLEAN, DATE, LONG, TIMESTAMP, TableSpec
from tripmart.session import scratch_folder
from tripmart.settings import MAX_OUTLIER_PCT, SOURCE_LAG
from tripmart.sources.feed import VALID_START
from tripmart.sources.inputs import INPUT_FIELDS, from_text, read_feed
from tripmart.sources.stored_table import StoredTable
from tripmart.streaming.runner import replay

# Maps each quality metric to the SQL predicate that matches failing records.
QUALITY_CHECKS = {
    "null_ids": "trip_id IS NULL",
    "null_starts": "trip_start_timestamp IS NULL",
    "null_fares": "fare IS NULL",
    "negative_records": any_of(f"{field} < 0" for field in NON_NEGATIVE_FIELDS),
    "outlier_count": "is_outlier = 1",
}

_ALERT = f"100 * outlier_count >= {MAX_OUTLIER_PCT} * record_count AS alert"

# Duplicates share a publication date, so keying on it limits deduplication to a batch's partitions.
RECORD_FAULTS = TableSpec(
    "record_faults",
    {
        "record_id": LONG,
        "published_date": DATE,
        **dict.fromkeys(QUALITY_CHECKS, BOOLEAN),
    },
    ("published_date", "record_id"),
    "published_date",
)

FEED_QUALITY = TableSpec(
    "feed_quality",
    {
        "published_date": DATE,
        "record_count": LONG,
        **dict.fromkeys(QUALITY_CHECKS, LONG),
        "alert": BOOLEAN,
    },
    ("published_date",),
    "published_date",
    calendar_sized=True,
)

BACKFILL = TableSpec(
    "backfill", {**INPUT_FIELDS["trip_feed"], "cursor_at": TIMESTAMP}, ("record_id",)
)


def feed_quality(faults: DataFrame) -> DataFrame:
    """Count records and failed checks per publication date, flagging high outlier rates."""
    count_exprs = {name: f"count_if({name})" for name in QUALITY_CHECKS}
    daily_df = faults.groupBy("published_date").agg(
        *alias_exprs(record_count="count(*)", **count_exprs)
    )
    return daily_df.selectExpr("*", _ALERT)


def _update_quality_metrics(figures: DataFrame, added: DataFrame) -> DataFrame:
    count_dfs = (daily_df.drop("alert") for daily_df in (figures, feed_quality(added)))
    return sum_by_key(FEED_QUALITY.key, *count_dfs).selectExpr("*", _ALERT)


def monitor_quality(
    feed: DataFrame, seen: StoredTable, figures: StoredTable
) -> DataStreamWriter:
    """Store deduplicated check results and update metrics for publication dates with new records."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen.insert_new(batch_df)
        refresh(figures, seen, feed_quality, _update_quality_metrics)

    check_results_df = from_text(feed).select(
        "record_id", *alias_exprs(published_date="date(published_at)", **QUALITY_CHECKS)
    )
    return check_results_df.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class _CursorState:
    """The latest publication timestamp, and the cursor excluding and including its records.

    Both cursors are needed because records with the same publication timestamp may span batches.
    """

    published_at: datetime | None = None
    cursor_before: datetime | None = None
    cursor_after: datetime | None = None


def collect_late_records(
    feed: DataFrame, backfill: StoredTable, lookback: timedelta = SOURCE_LAG
) -> DataStreamWriter:
    """Store the full records whose start time is more than ``lookback`` behind the cursor.

    The feed must arrive in publication order. The cursor is the maximum start time of previously
    published records, excluding any whose start time is later than their publication time. It is
    committed atomically with the late records.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = backfill.snapshot().notes
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if metadata.get("batch") == [query_id, batch_id]:
            return
        previous_state = _CursorState(
            *(ts and datetime.fromisoformat(ts) for ts in metadata.get("at", ()))
        )
        late_df, new_state = _find_late_records(batch_df, previous_state, lookback)
        serialized_state = [ts and ts.isoformat() for ts in astuple(new_state)]
        backfill.insert_new(
            late_df, {"batch": [query_id, batch_id], "at": serialized_state}
        )

    return feed.selectExpr("*", f"{VALID_START} AS start").writeStream.foreachBatch(
        process_batch
    )


def _find_late_records(
    batch_df: DataFrame, previous_state: _CursorState, lookback: timedelta
) -> tuple[DataFrame, _CursorState]:
    max_starts_df = batch_df.groupBy("published_at").agg(
        *alias_exprs(latest="max(if(start <= published_at, start, NULL))")
    )
    published_at, cursor_before, cursor_after = map(literal, astuple(previous_state))
    initial_cursor_expr = (
        f"if(published_at > {published_at}, {cursor_after}, {cursor_before})"
    )
    cursors = measure(
        OrderedGroups.of(max_starts_df, [], ["published_at"])
        .scan(earlier=exclusive_running_max("latest"))
        .rows()
        .selectExpr(
            "published_at",
            "latest",
            f"greatest(earlier, {initial_cursor_expr}) AS cursor_at",
        ),
        published_at=f"greatest(max(published_at), {published_at})",
        cursor_before=f"greatest(max(cursor_at), {cursor_before})",
        cursor_after=f"greatest(max(latest), {cursor_after})",
    )
    new_state = _CursorState(**cursors.figures)
    # Only records behind the batch's last cursor can be late, so filter first to reduce the shuffle.
    late_threshold_expr = f"start + {literal(lookback)}"
    candidates_df = batch_df.filter(
        f"{late_threshold_expr} < {literal(new_state.cursor_before)}"
    )
    joined_df = join_lookup(
        drop_exact_duplicates(candidates_df, "record_id"), cursors, ["published_at"]
    )
    return joined_df.filter(f"{late_threshold_expr} < cursor_at"), new_state


def stream_quality_monitor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, with restarts, and return quality metrics and alerts by publication date."""
    root = scratch_folder(spark, "stream")
    checks_table = StoredTable(spark, root, RECORD_FAULTS)
    metrics_table = StoredTable(spark, root, FEED_QUALITY)
    metrics_table.create()
    monitored_columns = ("record_id", "published_at", "tolls", "extras", *CORE_FIELDS)
    feed = read_feed(spark, data_dir).selectExpr(*monitored_columns)
    replay(
        feed,
        "record_id",
        partial(monitor_quality, seen=checks_table, figures=metrics_table),
        root,
    )
    return metrics_table.read()


def stream_late_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, with restarts, and return the records that a 14-day lookback would miss."""
    root = scratch_folder(spark, "stream")
    backfill = StoredTable(spark, root, BACKFILL)
    backfill.create()
    job = partial(collect_late_records, backfill=backfill)
    replay(read_feed(spark, data_dir), "published_at", job, root)
    return backfill.read().selectExpr(
        "record_id",
        "trip_id",
        "published_at",
        f"{VALID_START} trip_start_timestamp",
        "cursor_at",
    )
