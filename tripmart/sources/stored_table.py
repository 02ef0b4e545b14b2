"""Keyed Parquet tables with atomic appends and upserts.

Plain Parquet has no transactions, and overwriting a folder that the same job reads destroys it.
Each write therefore goes to a new folder, and a small numbered commit file then lists the folders
that make up the table. A failed write changes nothing, and readers get snapshot isolation.

Data is never deleted; ``unused_folders`` lists the folders that can be cleaned up. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.functions.sql import null_safe_isin
from tripmart.limits import (
    DATE_PARTITION_BYTES,
    SMALL_TABLE_ROWS,
    get_shuffle_partitions,
)
from tripmart.operators.dedup import deduplicate, deduplicate_wide_rows, upsert_rows
from tripmart.operators.joins import prefilter_by_keys, shuffle_join
from tripmart.operators.materialize import (
    COMPACT_PARQUET_OPTIONS,
    has_large_parquet_input,
    materialize,
    observe_metrics,
)
from tripmart.schemas import TableSpec
from tripmart.sources.buckets import read_buckets, write_buckets
from tripmart.sources.files import Folder

Dates = Collection[date | None]
Notes = Mapping[str, Any]
Metrics = dict[str, Any]

# Compact a table with no date column at this many patches, or when they hold over 25% of its rows.
_MAX_PATCHES = 32


@dataclass(frozen=True)
class Segment:
    """The data folder of one write. Its ``replaced`` dates have been superseded by later writes.

    A ``patch`` segment is merged on read: its rows supersede earlier rows with the same key.
    """

    folder: str
    version: int
    rows: int
    date_folders: bool
    dates: frozenset[date | None]
    replaced: frozenset[date | None] = frozenset()
    patch: bool = False


@dataclass(frozen=True)
class Index:
    """An index of the table's keys up to ``version``. All folders use the same hash bucketing."""

    version: int = 0
    buckets: int = 0
    folders: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """One committed table version. ``notes`` holds job progress metadata committed with it.

    The table has been append-only since version ``rewritten``.
    """

    version: int
    schema: StructType
    key: tuple[str, ...]
    segments: tuple[Segment, ...] = ()
    notes: Notes = field(default_factory=dict)
    rewritten: int = 0
    index: Index = Index()

    @property
    def written_rows(self) -> int:
        """The table's row count, or an upper bound if rows have been replaced."""
        return sum(segment.rows for segment in self.segments)

    @property
    def mark(self) -> str:
        """A snapshot ID that does not match any non-empty snapshot of another table."""
        folders = ",".join(segment.folder for segment in self.segments)
        return f"{self.version}:{zlib.crc32(folders.encode()):x}"

    @property
    def dates(self) -> set[date | None]:
        return self.dates_written_since(0)

    def dates_written_since(self, version: int) -> set[date | None]:
        newer_segments = (
            segment for segment in self.segments if segment.version > version
        )
        return {
            day
            for segment in newer_segments
            for day in segment.dates - segment.replaced
        }

    def only_grew_since(self, version: int) -> bool:
        return 0 < version and self.rewritten <= version

    def to_json(self) -> str:
        content = {**asdict(self), "schema": self.schema.jsonValue()}
        return json.dumps(
            content, default=lambda days: [day and day.isoformat() for day in days]
        )

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        content = json.loads(text)
        for segment in content["segments"]:
            for name in ("dates", "replaced"):
                segment[name] = _parse_dates(segment[name])
        return cls(
            content["version"],
            StructType.fromJson(content["schema"]),
            tuple(content["key"]),
            tuple(Segment(**segment) for segment in content["segments"]),
            content["notes"],
            content.get("rewritten", content["version"]),
            Index(**content.get("index", {})),
        )


class StoredTable:
    """A versioned table defined by ``spec`` and stored at ``<root>/<spec.name>``.

    Each write method makes one commit and creates the table if needed. It returns the number of
    ``rows`` written and any ``figures``, which are aggregate metrics observed during the write.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root.rstrip('/')}/{spec.name}")
        self._latest = Snapshot(0, spec.schema, spec.key)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Its version is 0 if the table doesn't exist."""
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, step = self._latest.version, 1
        while step:
            if self.folder.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._latest.version:
            self._latest = Snapshot.from_json(
                self.folder.read_text(_commit_name(version))
            )
        return self._latest

    def snapshot_with(self, snapshot_id: str | None) -> Snapshot | None:
        """Return the snapshot with this ID (``Snapshot.mark``), or None if the table has none."""
        if snapshot_id and self.folder.exists(
            name := _commit_name(int(snapshot_id.partition(":")[0]))
        ):
            snapshot = Snapshot.from_json(self.folder.read_text(name))
            return snapshot if snapshot.mark == snapshot_id else None
        return None

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read all rows or only ``dates``. Raises ``FileNotFoundError`` if the table is missing."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return self._scan(snapshot, dates)

    def read_added(
        self, after_version: int, end_version: int | None = None
    ) -> DataFrame:
        """Read rows written after ``after_version``, up to and including any ``end_version``."""
        snapshot = self.snapshot()
        max_version = snapshot.version if end_version is None else end_version
        segments = tuple(
            s for s in snapshot.segments if after_version < s.version <= max_version
        )
        return self._scan(replace(snapshot, segments=segments))

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match the batch's keys, for joining to it."""
        snapshot = self.snapshot()
        date_col = self.spec.date_column
        df = self._scan(
            snapshot,
            distinct_dates(batch_df, date_col) if date_col in snapshot.key else None,
        )
        return df if self.is_small() else prefilter_by_keys(df, batch_df, snapshot.key)

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Like ``read_for``, but avoid shuffling the stored side of a join with the batch.

        Returns only the key columns, or full rows if the spec sets ``looked_up_by``. A large
        table keeps a copy of these in a hash-bucketed index, which is updated first.
        """
        keys = self.spec.looked_up_by or self.spec.key
        columns = list(self.spec.fields if self.spec.looked_up_by else keys)
        if self.spec.date_column in keys:
            return self.read_for(batch_df).select(columns)
        base = self.snapshot()
        if self.is_small():
            return self._scan(base).select(columns)

        index = base.index
        unindexed_df = self.read_added(base.index.version).select(columns)
        if base.segments[-1].version > index.version:
            folders = [*index.folders, _folder_name("index", base)]
            index = Index(
                base.version,
                index.buckets or get_shuffle_partitions(self.spark),
                folders,
            )
            write_buckets(unindexed_df, self.folder / folders[-1], keys, index.buckets)
            self._commit(replace(base, index=index), base.segments, None)
        path_glob = self.folder / f"{{{','.join(index.folders)}}}"
        indexed_df = read_buckets(
            self.spark, path_glob, unindexed_df.schema, keys, index.buckets
        )
        return prefilter_by_keys(indexed_df, batch_df, keys)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.snapshot().version:
            self.recreate()

    def recreate(self) -> None:
        """Reset the table to the declared schema, clearing its rows and ``notes``."""
        empty_snapshot = Snapshot(
            self.snapshot().version, self.spec.schema, self.spec.key
        )
        self._commit(_invalidate_index(empty_snapshot), [], None)

    def append(
        self, rows: DataFrame, notes: Notes | None = None, **figures: str
    ) -> Metrics:
        base = self.snapshot()
        return self._write(base, base.segments, rows, notes, figures)

    def insert_new(
        self,
        rows: DataFrame,
        notes: Notes | None = None,
        order: Sequence[str] = (),
        **figures: str,
    ) -> Metrics:
        """Append the rows whose key has no nulls and is not already in the table.

        Deduplicates by key, keeping the first row in ``order``, or an arbitrary one without it.
        A large batch is prefiltered on its keys to avoid shuffling rows that already exist.
        """
        key = self.spec.key
        rows = rows.dropna(subset=key)
        has_value_cols = len(self.spec.fields) > len(key)
        if not self.snapshot().segments:
            deduped_df = (deduplicate_wide_rows if has_value_cols else deduplicate)(
                rows, key, order or key
            )
            return self.append(deduped_df, notes, **figures)
        existing_df = self.look_up(rows)
        if has_value_cols and has_large_parquet_input(rows):
            new_keys_df = shuffle_join(
                rows.select(*key).distinct(), existing_df, key, "left_anti"
            )
            rows = prefilter_by_keys(rows, new_keys_df, key)
        new_df = shuffle_join(
            deduplicate(rows, key, order or key), existing_df, key, "left_anti"
        )
        return self.append(new_df, notes, **figures)

    def replace(
        self, rows: DataFrame, notes: Notes | None = None, **figures: str
    ) -> Metrics:
        return self._write(self.snapshot(), (), rows, notes, figures)

    def replace_dates(
        self, rows: DataFrame, dates: Dates, notes: Notes | None = None
    ) -> Metrics:
        """Overwrite the given dates with ``rows``, leaving other dates untouched."""
        base = self.snapshot()
        segments = [
            replace(s, replaced=s.replaced | (s.dates & set(dates)))
            for s in base.segments
        ]
        return self._write(
            base, [s for s in segments if s.replaced != s.dates], rows, notes, {}
        )

    def upsert(self, rows: DataFrame, notes: Notes | None = None) -> Metrics:
        """Insert rows with new keys and replace rows with existing keys.

        For a large table, rewrite only the affected dates, or add a patch segment if it has no
        date column.
        """
        base = self.snapshot()
        if not base.segments:
            return self.replace(rows, notes)
        patch_sizes = [segment.rows for segment in base.segments if segment.patch]
        if (
            self.is_small()
            or len(patch_sizes) >= _MAX_PATCHES
            or 4 * sum(patch_sizes) > base.written_rows
        ):
            return self.replace(upsert_rows(self._scan(base), rows, base.key), notes)
        if self.spec.date_column is None:
            return self._write(base, base.segments, rows, notes, {}, patch=True)
        rows = materialize(rows)
        dates = distinct_dates(rows, self.spec.date_column)
        return self.replace_dates(
            upsert_rows(self._scan(base, dates), rows, base.key), dates, notes
        )

    def compact(self) -> Metrics:
        """Rewrite the table as one folder of evenly sized files."""
        return self.replace(self.read().hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List folders of superseded or failed writes. Readers of older snapshots may need them."""
        snapshot = self.snapshot()
        referenced = {
            *(segment.folder for segment in snapshot.segments),
            *snapshot.index.folders,
        }
        all_folders = self.folder.names("{segment,index}=*")
        return [self.folder / name for name in all_folders if name not in referenced]

    def is_small(self) -> bool:
        """Return whether the table is small enough that a full scan is cheaper than pruning."""
        return self.snapshot().written_rows <= SMALL_TABLE_ROWS.of(self.spark)

    def _scan(self, snapshot: Snapshot, dates: Dates | None = None) -> DataFrame:
        if any(segment.patch for segment in snapshot.segments):
            return self._scan_patched(snapshot)
        path_groups = defaultdict(list)
        for segment in snapshot.segments:
            if dates is None or not (segment.dates - segment.replaced).isdisjoint(
                dates
            ):
                path_groups[segment.date_folders, segment.replaced].append(
                    self.folder / segment.folder
                )
        if not path_groups:
            return (
                self.spark.range(0)
                .selectExpr(*_cast_to_schema(snapshot.schema, "NULL"))
                .limit(0)
            )

        group_dfs = []
        for (is_partitioned, replaced_dates), paths in path_groups.items():
            reader = self.spark.read.schema(snapshot.schema)
            if is_partitioned:
                group_df = reader.option("basePath", self.folder.path).parquet(*paths)
                group_df = group_df.selectExpr(*snapshot.schema.names)
            else:
                group_df = reader.parquet(*paths)
            if replaced_dates:
                group_df = group_df.filter(f"NOT {self._on_dates(replaced_dates)}")
            group_dfs.append(group_df)
        df = reduce(DataFrame.union, group_dfs)
        return df if dates is None else df.filter(self._on_dates(dates))

    def _scan_patched(self, snapshot: Snapshot) -> DataFrame:
        reader = self.spark.read.schema(snapshot.schema)
        segment_dfs = (
            reader.parquet(self.folder / s.folder).selectExpr(
                "*", f"{s.version} AS _version"
            )
            for s in snapshot.segments
        )
        df = reduce(DataFrame.union, segment_dfs)
        return deduplicate(df, snapshot.key, ["_version DESC"]).drop("_version")

    def _on_dates(self, dates: Dates) -> str:
        # Epoch days still prune partitions and, unlike dates, aren't shifted by predicate pushdown.
        epoch_days = (day and (day - date(1970, 1, 1)).days for day in dates)
        return null_safe_isin(f"unix_date({self.spec.date_column})", epoch_days)

    def _write(
        self,
        base: Snapshot,
        retained_segments: Collection[Segment],
        rows: DataFrame,
        notes: Notes | None,
        figures: dict[str, str],
        patch: bool = False,
    ) -> Metrics:
        date_col = self.spec.date_column
        rows = rows.selectExpr(*_cast_to_schema(base.schema))
        is_partitioned = (
            date_col is not None
            and not self.spec.calendar_sized
            and _estimate_size_bytes(rows) >= DATE_PARTITION_BYTES.of(self.spark)
        )
        if is_partitioned:
            # Unlike repartitioning, rebalancing splits a skewed date across multiple tasks.
            rows = rows.hint("rebalance", date_col)
        if date_col is not None:
            # Cast to string: Spark returns dates via a hybrid calendar that skips ten days in 1582.
            dates_expr = (
                f"CAST(collect_set(struct({date_col})) AS array<struct<day: string>>)"
            )
            figures = {**figures, "_dates": dates_expr}
        rows, observation = observe_metrics(rows, _rows="count(*)", **figures)

        folder = _folder_name("segment", base)
        writer = rows.write.options(**COMPACT_PARQUET_OPTIONS)
        writer.parquet(
            self.folder / folder, partitionBy=date_col if is_partitioned else None
        )

        metrics = observation.get
        row_count = metrics.pop("_rows")
        dates = _parse_dates(row.day for row in metrics.pop("_dates", []))
        segment = Segment(
            folder, base.version + 1, row_count, is_partitioned, dates, patch=patch
        )
        if patch or tuple(retained_segments) != base.segments:
            base = _invalidate_index(base)
        self._commit(
            base,
            [*retained_segments, segment] if row_count else retained_segments,
            notes,
        )
        return {"rows": row_count, **metrics}

    def _commit(
        self, base: Snapshot, segments: Iterable[Segment], notes: Notes | None
    ) -> None:
        notes = {**base.notes, **(notes or {})}
        snapshot = replace(
            base, version=base.version + 1, segments=tuple(segments), notes=notes
        )
        self.folder.write_text(
            _commit_name(snapshot.version), snapshot.to_json(), replace=False
        )
        self._latest = snapshot


def distinct_dates(rows: DataFrame, date_expr: str) -> list[date | None]:
    """Collect the distinct dates. The result size is bounded by the date range, not row count."""
    return [row[0] for row in rows.selectExpr(date_expr).distinct().collect()]


def _invalidate_index(base: Snapshot) -> Snapshot:
    """Return ``base`` marked as rewritten, with no index, for a commit that is not append-only."""
    return replace(base, rewritten=base.version + 1, index=Index())


def _folder_name(prefix: str, base: Snapshot) -> str:
    return f"{prefix}=v{base.version + 1}-{uuid.uuid4().hex[:12]}"


def _parse_dates(iso_dates: Iterable[str | None]) -> frozenset[date | None]:
    return frozenset(value and date.fromisoformat(value) for value in iso_dates)


def _commit_name(version: int) -> str:
    return f"_commit-{version:06d}.json"


def _cast_to_schema(schema: StructType, value: str | None = None) -> list[str]:
    return [
        f"CAST({value or f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    ]


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, capped at the input size as it multiplies join sides."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    unique_leaves = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    input_bytes = sum(
        int(leaf.stats().sizeInBytes()) for leaf in unique_leaves.values()
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)
