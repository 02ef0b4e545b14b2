"""Time interval operators that avoid self-joins."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tripmart.functions.dates import floor_time, interval_to_seconds
from tripmart.functions.sql import explode_records, literal, alias_exprs, record
from tripmart.operators.ordering import OrderedGroups, exclusive_running_sum


def count_overlaps(
    spans: DataFrame, row_id: str, key: str, start: str, end: str
) -> DataFrame:
    """For each positive-length interval, count the other intervals with its key that overlap it.

    Uses a sweep line: the intervals that start before it ends, minus those that have ended by its
    start. Both are running counts over the key's start and end events in time order. Ends sort
    before starts at the same timestamp, because adjacent intervals do not overlap.
    """
    endpoints = [
        record(time=start, is_start="true"),
        record(time=end, is_start="false"),
    ]
    events = spans.filter(f"{start} < {end}").select(
        row_id, key, explode_records(endpoints)
    )

    def aggregate_by_interval(running_counts: DataFrame) -> DataFrame:
        return running_counts.groupBy(row_id, key).agg(
            *alias_exprs(
                **{start: "min(time)", end: "max(time)"},
                overlap_count="sum(if(is_start, -ended, started)) - 1",
            )
        )

    return (
        OrderedGroups.of(events, [key], ["time", "is_start", row_id])
        .scan(
            started=exclusive_running_sum("int(is_start)"),
            ended=exclusive_running_sum("int(NOT is_start)"),
        )
        .transform(aggregate_by_interval)
        .rows()
    )


def sessionize(
    spans: DataFrame, key: str, start: str, end: str, gap_minutes: int, **sum_exprs: str
) -> DataFrame:
    """Merge each key's intervals into sessions that are at least ``gap_minutes`` apart.

    Returns each session's earliest ``start``, latest ``end`` and the totals of ``sum_exprs``.
    Intervals starting in the same ``gap_minutes`` time bucket always share a session, so they are
    pre-aggregated. This leaves only a few rows per key and day, even for skewed keys.
    """
    bounds_aggs = {start: f"min({start})", end: f"max({end})"}
    buckets = spans.groupBy(
        key, *alias_exprs(stretch=floor_time(start, gap_minutes))
    ).agg(
        *alias_exprs(
            **bounds_aggs, **{name: f"sum({expr})" for name, expr in sum_exprs.items()}
        )
    )
    window = f"PARTITION BY {key} ORDER BY stretch"
    prev_max_end = (
        f"max({end}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    gap = literal(timedelta(minutes=gap_minutes))
    return (
        buckets.selectExpr(
            "*", f"coalesce({start} - {prev_max_end} >= {gap}, true) AS opens"
        )
        .selectExpr("*", f"count_if(opens) OVER ({window}) AS session")
        .groupBy(key, "session")
        .agg(
            *alias_exprs(
                **bounds_aggs,
                **{name: f"coalesce(sum({name}), 0)" for name in sum_exprs},
            )
        )
        .drop("session")
    )


def explode_time_slots(
    spans: DataFrame, start: str, seconds: str, slot_minutes: int
) -> DataFrame:
    """Emit one row per time slot an interval overlaps, adding ``slot_start`` and ``slot_seconds``."""
    slot_width = slot_minutes * 60
    first_slot = floor_time(start, slot_minutes)
    num_slots = f"int(ceil((_from + {seconds}) / {slot_width}))"
    return (
        spans.filter(f"{start} IS NOT NULL AND {seconds} > 0")
        .select(
            "*",
            *alias_exprs(
                _first=first_slot, _from=interval_to_seconds(f"{start} - {first_slot}")
            ),
        )
        .selectExpr("*", f"explode(sequence(0, {num_slots} - 1)) AS _slot")
        .selectExpr(
            *spans.columns,
            f"_first + make_dt_interval(0, 0, _slot * {slot_minutes}) AS slot_start",
            f"least(_from + {seconds}, (_slot + 1) * {slot_width}) - greatest(_from, _slot * {slot_width})"
            " AS slot_seconds",
        )
    )
