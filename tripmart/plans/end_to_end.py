"""End-to-end pipeline stages, from source ingestion to dashboard exports."""

import logging
import time
from collections.abc import Collection
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import literal, alias_exprs
from tripmart.operators.joins import join_lookup, shuffle_join
from tripmart.operators.materialize import materialize, measure
from tripmart.plans.backfill import backfill
from tripmart.plans.export import (
    create_database_tables,
    export_database_marts,
    export_marts,
    mirror_model,
)
from tripmart.plans.incremental import Cursor
from tripmart.plans.ingest import ingest_window
from tripmart.plans.model import TripModel
from tripmart.plans.staging import (
    UNREADABLE_PAGES,
    StagingReport,
    stage_folder,
    stage_pages,
)
from tripmart.quality.checks import standard_checks, write_report
from tripmart.schemas import DAILY_KPIS, LONG, STAGING, TableSpec
from tripmart.session import scratch_folder
from tripmart.settings import (
    OUTLIER_LIMITS,
    PAGE_SIZE,
    REPORTING_PERIOD,
    SOURCE_LAG,
    OutlierLimits,
    Period,
)
from tripmart.sources.csv_files import CsvFile, read_csv
from tripmart.sources.database import Database
from tripmart.sources.feed import Feed, TableFeed
from tripmart.sources.files import Folder
from tripmart.sources.inputs import read_feed
from tripmart.sources.pages import (
    PageWriteResult,
    PageFiles,
    read_page_files,
    write_pages,
)
from tripmart.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

STAGES = ("schema", "ingest", "staging", "load", "quality", "export")

# Page file metadata at load time. A rewritten page has a different modification time or size.
LOADED_PAGES = TableSpec(
    "loaded_pages", {"page_no": LONG, "modified": LONG, "bytes": LONG}, ("page_no",)
)

# The first two nights after the reporting period, followed by two later runs.
UPDATE_TIMES = (
    datetime(2026, 2, 1),
    datetime(2026, 2, 2),
    datetime(2026, 2, 16),
    datetime(2026, 4, 1),
)


@dataclass(frozen=True)
class UpdateResult:
    """Result of one run of the daily job."""

    staging: StagingReport
    inserted_trips: int
    exports: dict[str, CsvFile]
    cursor: Cursor


@dataclass(frozen=True)
class Warehouse:
    """The raw, staging, model, quality and export layers stored under ``root``.

    Stages share state only through these files, so each can run independently in its own
    session. A ``feed`` is required only for fetching. If ``database`` is set, the model is
    mirrored to it after every load, and exports are read from it.
    """

    spark: SparkSession
    root: str
    feed: Feed | None = None
    period: Period = REPORTING_PERIOD
    page_size: int = PAGE_SIZE
    limits: OutlierLimits = OUTLIER_LIMITS
    database: Database | None = None

    @property
    def raw_folder(self) -> str:
        return f"{self.root}/raw"

    @cached_property
    def staged(self) -> StoredTable:
        return StoredTable(self.spark, self.root, STAGING)

    @cached_property
    def unreadable(self) -> StoredTable:
        """Table of unreadable raw pages that need to be fetched again."""
        return StoredTable(self.spark, self.root, UNREADABLE_PAGES)

    @cached_property
    def model(self) -> TripModel:
        return TripModel(self.spark, f"{self.root}/model")

    def run(self, stages: Collection[str] = STAGES) -> dict[str, Any]:
        """Run the stages in pipeline order and return their reports, stopping at the first error.

        A run that includes the load stage ends by saving the cursor that ``update`` resumes from.
        """
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
            )
        if "ingest" in stages:
            self._require_feed()
        reports = {}
        for stage in sorted(stages, key=STAGES.index):
            start_time = time.monotonic()
            reports[stage] = getattr(self, stage)()
            log.info("stage %s took %.1f s", stage, time.monotonic() - start_time)
        if "load" in stages:
            loaded_df = self.staged.read().filter(
                f"trip_start_timestamp <= {literal(self.period.end)}"
            )
            (latest_start,) = loaded_df.selectExpr("max(trip_start_timestamp)").first()
            folder = Folder(self.spark, self.root)
            Cursor.load(folder, self.period).advance(folder, latest_start)
        return reports

    def schema(self) -> None:
        self.model.create()
        if self.database:
            create_database_tables(self.database)

    def ingest(self) -> PageWriteResult:
        return ingest_window(
            self._require_feed(), self.raw_folder, self.period, self.page_size
        )

    def staging(self) -> StagingReport:
        return stage_folder(self.raw_folder, self.staged, self.unreadable, self.limits)

    def load(self) -> dict[str, int]:
        write_counts = self.model.load(self.staged.read())
        self.mirror()
        return write_counts

    def quality(self, period: Period | None = None) -> DataFrame:
        checks = standard_checks(period or self.period, self.limits)
        return write_report(self.staged.read(), f"{self.root}/quality", checks)

    def export(self) -> dict[str, CsvFile]:
        folder = f"{self.root}/exports"
        if self.database:
            return export_database_marts(self.database, folder)
        return export_marts(self.model, folder)

    def update(
        self, now: datetime | None = None, lookback: timedelta = SOURCE_LAG
    ) -> UpdateResult:
        """Run the daily job: ingest, stage, load, validate and export new source records.

        Fetches trips starting from ``lookback`` before the saved cursor up to ``now``, or the full
        period if there is no cursor yet. The cursor is saved last, so an interrupted run is safe
        to retry.
        """
        feed = self._require_feed()
        folder = Folder(self.spark, self.root)
        cursor = Cursor.load(folder, self.period)
        now = now or datetime.now()
        start = max(self.period.start, cursor.latest_start - lookback)
        end = now if cursor.runs else self.period.end

        landing_path = folder / f"updates/{cursor.runs + 1:05d}-{now:%Y%m%dT%H%M%S}"
        write_pages(feed.pages(start, end, self.page_size), f"{landing_path}/raw")
        pages_df = read_page_files(self.spark, f"{landing_path}/raw", required=False)
        unreadable_table = StoredTable(self.spark, landing_path, UNREADABLE_PAGES)
        report = stage_pages(
            pages_df, self.staged.replace, unreadable_table, self.limits
        )

        inserted_count = self.model.fact.insert_new(self.staged.read())["rows"]
        self.model.refresh_marts()
        self.mirror()
        self.quality(Period(start.date(), max(start, end).date()))
        exports = self.export()
        return UpdateResult(
            report, inserted_count, exports, cursor.advance(folder, report.latest_start)
        )

    def backfill(self) -> DataFrame:
        """Refetch the period, restate the model and its exports, and return the change report."""
        source_df = self._require_feed().records(self.period.start, self.period.end)
        report_df = backfill(self.model, source_df, self.period, self.limits)
        self.mirror()
        self.export()
        return report_df

    def load_new_pages(self) -> int:
        """Load the raw pages added or modified since the last call and return their count."""
        page_files = PageFiles(self.spark, self.raw_folder)
        loaded_pages_table = StoredTable(self.spark, self.root, LOADED_PAGES)
        loaded_pages_table.create()
        pending_pages = measure(
            shuffle_join(
                page_files.stamps(),
                loaded_pages_table.read(),
                LOADED_PAGES.fields,
                "left_anti",
            ),
            oldest="min(if(bytes > 0, modified, unix_millis(now())))",
        )
        if pending_pages.count:
            pages_df = join_lookup(
                page_files.read(pending_pages.figures["oldest"]),
                pending_pages,
                ["page_no"],
            )
            stage_pages(
                pages_df, self.model.fact.insert_new, self.unreadable, self.limits
            )
            self.model.refresh_marts()
            self.mirror()
            loaded_pages_table.upsert(pending_pages.rows)
        return pending_pages.count

    def mirror(self) -> None:
        """Sync the stored model to the database, if one is configured."""
        if self.database:
            mirror_model(self.model, self.database)

    def _require_feed(self) -> Feed:
        if self.feed is None:
            raise ValueError("fetching needs a feed")
        return self.feed


def run_end_to_end_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six stages on the feed and return the exported daily mart."""
    feed = TableFeed(read_feed(spark, data_dir))
    reports = Warehouse(spark, scratch_folder(spark, "warehouse"), feed).run()
    return read_csv(spark, reports["export"][DAILY_KPIS.name])


def run_daily_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four scheduled incremental updates and return the daily mart exported by each."""
    root = scratch_folder(spark, "warehouse")
    feed = TableFeed(read_feed(spark, data_dir))
    export_dfs = []
    for run_time in UPDATE_TIMES:
        result = Warehouse(spark, root, feed.as_of(run_time)).update(run_time)
        run_no, cursor_after = map(literal, astuple(result.cursor))
        # Materialize now because the next update overwrites the file.
        daily_df = materialize(read_csv(spark, result.exports[DAILY_KPIS.name]))
        export_dfs.append(
            daily_df.select(*alias_exprs(run_no=run_no, cursor_after=cursor_after), "*")
        )
    return reduce(DataFrame.union, export_dfs)
