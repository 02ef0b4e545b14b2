"""The paginated trip source interface, and an implementation over a table of published records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame

from tripmart.functions.parsing import parse_timestamp
from tripmart.functions.sql import literal, alias_exprs, null_safe_isin
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import has_large_parquet_input, materialize

VALID_START = parse_timestamp("trip_start_timestamp")

_SORT_COLUMNS = ("_start", "record_id")

_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Number of low bits of monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


class Feed(Protocol):
    """A source of trip records, queried by an inclusive range of start times."""

    def records(self, start: datetime, end: datetime) -> DataFrame:
        """Return the raw string fields and a ``record_id``. Rows sharing an ID are duplicates."""

    def pages(self, start: datetime, end: datetime, page_size: int) -> DataFrame:
        """Return records sorted by start time and paginated, as ``write_pages`` expects them."""


@dataclass(frozen=True)
class TableFeed:
    """A feed that simulates the remote source using a table of published records."""

    published: DataFrame

    def as_of(self, timestamp: datetime) -> TableFeed:
        """Return a snapshot of the feed with the records published at or before ``timestamp``."""
        return TableFeed(self.published.filter(f"published_at <= {literal(timestamp)}"))

    def records(self, start: datetime, end: datetime) -> DataFrame:
        # Valid timestamps sort as strings, so the first filter pushes down and avoids most parsing.
        first_day = start.date().isoformat()
        last_day = end.date().isoformat()
        return self.published.filter(
            f"trip_start_timestamp >= '{first_day}' AND trip_start_timestamp < '{last_day}T24'"
        ).filter(f"{VALID_START} BETWEEN {literal(start)} AND {literal(end)}")

    def pages(self, start: datetime, end: datetime, page_size: int) -> DataFrame:
        """Build all offset/limit pages at once by assigning each record a global offset.

        ``record_id`` breaks ties, so no record is skipped or duplicated at a page boundary.
        """
        records = self.records(start, end).selectExpr("*", f"{VALID_START} AS _start")
        return (
            _paginate_by_key_boundaries
            if has_large_parquet_input(records)
            else _paginate_by_record_sort
        )(records, page_size)


def _paginate_by_record_sort(records: DataFrame, page_size: int) -> DataFrame:
    """Sort full records into range partitions, reshuffling only pages that span partitions."""
    numbered, start_offsets, count = _with_offsets(records, json=_to_json_expr(records))
    fragments = _pieces(numbered, page_size, count)
    spans_partitions = null_safe_isin(
        "page_no", {n // page_size + 1 for n in start_offsets if n % page_size}
    )
    reshuffled = fragments.filter(spans_partitions).repartition("page_no")
    return fragments.filter(f"NOT {spans_partitions}").union(reshuffled)


def _paginate_by_key_boundaries(records: DataFrame, page_size: int) -> DataFrame:
    """Sort only the keys to find page boundaries, then shuffle each record once, by page."""
    sort_key = f"struct({', '.join(_SORT_COLUMNS)})"
    epoch_hour = "unix_date(date(_start)) * 24 + hour(_start)"
    keys, _, count = _with_offsets(
        records.select(*_SORT_COLUMNS), _key=sort_key, _hour=epoch_hour
    )
    hourly_boundaries = keys.groupBy("_hour").agg(
        *alias_exprs(
            _pages_before=f"(min(offset) + {page_size - 1}) div {page_size}",
            _openers=f"sort_array(collect_list(if(offset % {page_size} = 0, _key, NULL)))",
        )
    )
    # Use binary search, since a busy hour can contain any number of page boundaries.
    steps = (
        str(1 << bit) for bit in reversed(range((count // page_size + 1).bit_length()))
    )
    page_in_hour = f"""aggregate(array({', '.join(steps)}), 0,
        (passed, step) -> if(get(_openers, passed + step - 1) <= {sort_key}, passed + step, passed))"""
    paged = join_lookup(
        records.selectExpr("*", f"{epoch_hour} AS _hour"), hourly_boundaries, ["_hour"]
    ).selectExpr(
        "* EXCEPT (_hour, _pages_before, _openers)",
        f"_pages_before + {page_in_hour} AS _page",
    )
    deduplicated = deduplicate(
        paged.repartition("_page"), ["_page", *_SORT_COLUMNS], _SORT_COLUMNS
    )
    row_index = f"row_number() OVER (PARTITION BY _page ORDER BY {', '.join(_SORT_COLUMNS)}) - 1"
    numbered = deduplicated.selectExpr(
        "*", f"(_page - 1) * {page_size} + {row_index} AS _offset"
    )
    json_records = numbered.select(
        *alias_exprs(json=_to_json_expr(records), offset="_offset")
    )
    return _pieces(json_records, page_size, count)


def _with_offsets(
    records: DataFrame, **values: str
) -> tuple[DataFrame, list[int], int]:
    """Deduplicate and sort records in one range shuffle, deriving offsets from partition sizes.

    Returns a DataFrame of ``values`` and ``offset``, the partition start offsets and the row count.
    """
    deduplicated = deduplicate(
        records.repartitionByRange(*_SORT_COLUMNS), _SORT_COLUMNS, _SORT_COLUMNS
    )
    row_index = f"monotonically_increasing_id() % {1 << _ROW_BITS}"
    columns = alias_exprs(block="spark_partition_id()", place=row_index, **values)
    # Range boundaries come from sampling, so materialize the partitions before counting their rows.
    partitioned = materialize(
        deduplicated.sortWithinPartitions(*_SORT_COLUMNS).select(*columns)
    )
    partition_sizes = dict(partitioned.groupBy("block").count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    ]
    *start_offsets, count = accumulate(ordered_sizes, initial=0)
    start_offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in start_offsets)})[block]"
    )
    return (
        partitioned.selectExpr(*values, f"{start_offset_expr} + place AS offset"),
        start_offsets,
        count,
    )


def _to_json_expr(records: DataFrame) -> str:
    fields = (
        f"`{name.replace('`', '``')}`" for name in records.columns if name != "_start"
    )
    time_format = f"map('timestampNTZFormat', {literal(_JSON_TIME_FORMAT)})"
    return f"to_json(struct({', '.join(fields)}), {time_format})"


def _pieces(numbered: DataFrame, page_size: int, count: int) -> DataFrame:
    position = f"offset % {page_size} + 1"
    is_last_in_page = f"{position} = {page_size} OR offset = {count - 1}"
    return numbered.select(
        *alias_exprs(
            page_no=f"offset div {page_size} + 1",
            position=position,
            text=f"concat(if({position} = 1, '[', ','), json, if({is_last_in_page}, ']', ''))",
            records="1",
        )
    )
