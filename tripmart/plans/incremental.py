"""Cursor-based incremental ingestion of records added since the last run."""

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.materialize import from_records
from tripmart.schemas import FACT_TRIPS, INT, LONG, TIMESTAMP, build_schema
from tripmart.session import run_concurrently, scratch_folder
from tripmart.settings import (
    OUTLIER_LIMITS,
    REPORTING_PERIOD,
    SOURCE_LAG,
    OutlierLimits,
    Period,
)
from tripmart.sources.feed import VALID_START, Feed, TableFeed
from tripmart.sources.files import Folder
from tripmart.sources.inputs import from_text, read_feed
from tripmart.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

CURSOR_FILE = "cursor.json"

# Fact table with lineage columns for each trip's ingestion run and source record.
TRACED_FACT_TRIPS = FACT_TRIPS.with_fields(run_no=INT, record_id=LONG)

# Semi-monthly runs over the reporting period, plus a final run for late-arriving records.
RUN_TIMES = (
    datetime(2026, 1, 1),
    datetime(2026, 1, 16),
    datetime(2026, 2, 1),
    datetime(2026, 2, 16),
    datetime(2026, 4, 1),
)

_RUN_SCHEMA = build_schema(
    {
        "run_no": INT,
        "cursor_before": TIMESTAMP,
        "cursor_after": TIMESTAMP,
        "fetched_records": LONG,
        "inserted_trips": LONG,
        "stored_trips": LONG,
    }
)


@dataclass(frozen=True)
class Cursor:
    """The number of completed runs and the high-water mark of fetched trip start times."""

    runs: int
    latest_start: datetime

    @classmethod
    def load(cls, folder: Folder, period: Period) -> "Cursor":
        if not folder.exists(CURSOR_FILE):
            return cls(0, period.start)
        state = json.loads(folder.read_text(CURSOR_FILE))
        return cls(state["runs"], datetime.fromisoformat(state["cursor"]))

    def advance(self, folder: Folder, latest_start: datetime | None) -> "Cursor":
        """Record a completed run and save the cursor. The high-water mark never decreases."""
        new_cursor = Cursor(
            self.runs + 1, max(self.latest_start, latest_start or self.latest_start)
        )
        state = {"runs": new_cursor.runs, "cursor": new_cursor.latest_start.isoformat()}
        folder.write_text(CURSOR_FILE, json.dumps(state))
        return new_cursor


@dataclass(frozen=True)
class IngestRun:
    run_no: int
    cursor_before: datetime
    cursor_after: datetime
    fetched_records: int
    inserted_trips: int
    stored_trips: int


@dataclass(frozen=True)
class IncrementalIngest:
    """Appends new trips to ``fact``, resuming from the latest trip start time fetched so far.

    Trips are published weeks after they start, so some arrive behind the cursor. ``lookback``
    rereads that interval before the cursor, and the fact table deduplicates the overlap.
    """

    fact: StoredTable
    state_folder: str
    period: Period = REPORTING_PERIOD
    lookback: timedelta = timedelta(0)
    limits: OutlierLimits = OUTLIER_LIMITS

    def run(self, feed: Feed) -> IngestRun:
        """Fetch and insert new trips. The cursor advances last, so a failed run is safe to retry."""
        folder = Folder(self.fact.spark, self.state_folder)
        cursor = Cursor.load(folder, self.period)
        start = max(self.period.start, cursor.latest_start - self.lookback)
        source_df = feed.records(start, self.period.end)
        trips_df = from_text(source_df, self.limits).selectExpr(
            "*", f"{cursor.runs + 1} AS run_no"
        )
        fetch_metrics_df = source_df.selectExpr(
            "count(DISTINCT record_id)", f"max({VALID_START})"
        )

        write_metrics, (record_count, latest_start) = run_concurrently(
            self.fact.spark,
            [
                lambda: self.fact.insert_new(trips_df, order=["record_id"]),
                fetch_metrics_df.first,
            ],
        )
        new_cursor = cursor.advance(folder, latest_start)
        run = IngestRun(
            run_no=new_cursor.runs,
            cursor_before=cursor.latest_start,
            cursor_after=new_cursor.latest_start,
            fetched_records=record_count,
            inserted_trips=write_metrics["rows"],
            stored_trips=self.fact.snapshot().written_rows,
        )
        log.info("%s", run)
        return run

    def replay(
        self, feed: TableFeed, run_times: Iterable[datetime] = RUN_TIMES
    ) -> list[IngestRun]:
        """Simulate a schedule by ingesting from the source as of each run time."""
        return [self.run(feed.as_of(run_time)) for run_time in run_times]


def _create_ingest(spark: SparkSession, lookback: timedelta) -> IncrementalIngest:
    root = scratch_folder(spark, "incremental")
    return IncrementalIngest(
        StoredTable(spark, root, TRACED_FACT_TRIPS), root, lookback=lookback
    )


def incremental_cursor_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay five runs without a lookback and return each run's cursor positions and counts."""
    runs = _create_ingest(spark, timedelta(0)).replay(
        TableFeed(read_feed(spark, data_dir))
    )
    return from_records(spark, [asdict(run) for run in runs], _RUN_SCHEMA)


def incremental_lookback_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay five runs with a 14-day lookback and return each trip with the run that loaded it."""
    ingest = _create_ingest(spark, SOURCE_LAG)
    ingest.replay(TableFeed(read_feed(spark, data_dir)))
    return ingest.fact.read().selectExpr(
        "trip_id", "run_no", "record_id", "trip_start_timestamp", "trip_total"
    )
