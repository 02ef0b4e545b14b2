"""Profiling of the raw source feed: invalid values, duplicates, corrections and publication lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import interval_to_seconds
from tripmart.functions.measures import total
from tripmart.functions.parsing import parse_fields
from tripmart.functions.sql import literal, alias_exprs, concat_matching_names, record
from tripmart.operators.dedup import drop_exact_duplicates, deduplicate
from tripmart.operators.ordering import (
    OrderedGroups,
    following,
    group_sum,
    previous,
    exclusive_running_sum,
)
from tripmart.operators.quantiles import build_cumulative_histogram, quantile
from tripmart.schemas import STRING, STRING_FIELDS, TRIP_FIELDS
from tripmart.settings import SOURCE_LAG
from tripmart.sources.feed import VALID_START
from tripmart.sources.inputs import read_feed

TYPED_FIELDS = {name: dtype for name, dtype in TRIP_FIELDS.items() if dtype != STRING}


def cast_fields(feed: DataFrame) -> DataFrame:
    """Cast each record to the trip schema and list the fields nulled by a failed cast."""
    records = drop_exact_duplicates(
        feed.selectExpr("record_id", *TRIP_FIELDS), "record_id"
    )
    typed_records = records.select(
        "record_id",
        *alias_exprs(
            **parse_fields(TRIP_FIELDS), text=f"struct({', '.join(TYPED_FIELDS)})"
        ),
    )
    cast_failed = {
        name: f"text.{name} IS NOT NULL AND {name} IS NULL" for name in TYPED_FIELDS
    }
    return typed_records.select(
        "*", *alias_exprs(junk_fields=concat_matching_names(cast_failed))
    ).drop("text")


def summarize_cast_failures(feed: DataFrame) -> DataFrame:
    """Count missing, invalid and valid values per typed field, and find the top invalid value."""
    failure_exprs = (
        f"if({cast_expr} IS NULL, {record(field_name=literal(name), text=name)}, NULL)"
        for name, cast_expr in parse_fields(TYPED_FIELDS).items()
    )
    failures_by_field = (
        feed.selectExpr(
            "record_id", f"explode(array({', '.join(failure_exprs)})) AS fault"
        )
        .filter("fault IS NOT NULL")
        .groupBy("fault.field_name", "fault.text")
        .agg(*alias_exprs(records="count(DISTINCT record_id)"))
        .groupBy("field_name")
        .agg(
            *alias_exprs(
                missing=total("if(text IS NULL, records, 0)"),
                junk=total("if(text IS NULL, 0, records)"),
                top="min(struct(-records AS order, text)) FILTER (WHERE text IS NOT NULL)",
            )
        )
    )
    all_fields = feed.selectExpr("count(DISTINCT record_id) AS records").selectExpr(
        "records",
        f"explode(array({', '.join(map(literal, TYPED_FIELDS))})) AS field_name",
    )
    return all_fields.join(failures_by_field, "field_name", "left").selectExpr(
        "field_name",
        "coalesce(missing, 0) AS missing_count",
        "coalesce(junk, 0) AS junk_count",
        "records - coalesce(missing + junk, 0) AS valid_count",
        "top.text AS top_junk",
        "coalesce(-top.order, 0) AS top_junk_count",
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Return the first raw record for each ``trip_id`` and the number of duplicates removed."""
    first_record = (
        "min(struct(record_id, published_at, trip_start_timestamp, tips, trip_total))"
    )
    return (
        feed.groupBy("trip_id")
        .agg(*alias_exprs(first=first_record, rows_removed="count(*) - 1"))
        .selectExpr("trip_id", "first.*", "rows_removed")
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per trip version, with its validity period.

    A record starts a new version unless its raw values match the trip's previous record.
    """
    # Compare a hash instead of all 21 fields, which greatly reduces the size of both shuffles.
    records = drop_exact_duplicates(
        feed.filter("trip_id IS NOT NULL").selectExpr(
            "trip_id",
            "record_id",
            "published_at",
            "fare",
            "tips",
            "trip_total",
            f"sha2(to_json(array({', '.join(STRING_FIELDS)})), 256) AS content",
        ),
        "record_id",
    )
    version_starts = (
        OrderedGroups.of(records, ["trip_id"], ["record_id"], sized_by=feed)
        .scan(
            before=previous("content"),
            place=exclusive_running_sum("1"),
            records=group_sum("1"),
        )
        .transform(lambda df: df.filter("NOT content <=> before"))
        .scan(
            versions=exclusive_running_sum("1"),
            next=following("struct(published_at, place)"),
        )
    )
    return version_starts.rows().selectExpr(
        "trip_id",
        "int(versions + 1) AS version_no",
        "record_id",
        "published_at AS valid_from",
        "next.published_at AS valid_to",
        "coalesce(next.place, records) - place AS record_count",
        "fare",
        "tips",
        "trip_total",
    )


def _compute_publication_lags(feed: DataFrame) -> DataFrame:
    """Return each trip's company and the lag between its start and first publication."""
    lags = feed.filter("trip_id IS NOT NULL").selectExpr(
        "trip_id", "record_id", "company", f"published_at - {VALID_START} AS lag"
    )
    return deduplicate(lags, ["trip_id"], ["record_id"]).filter("lag IS NOT NULL")


def compute_lookback_coverage(feed: DataFrame) -> DataFrame:
    """Compute the trip count and cumulative share by publication lag, rounded up to whole days."""
    lag_days = f"int(greatest(ceil({interval_to_seconds('lag')} / 86400), 0))"
    # The unpartitioned windows are safe: they see one row per day of lag, regardless of input size.
    cumulative_share = (
        "sum(trip_count) OVER (ORDER BY lag_days) / sum(trip_count) OVER ()"
    )
    return (
        _compute_publication_lags(feed)
        .groupBy(*alias_exprs(lag_days=lag_days))
        .agg(*alias_exprs(trip_count="count(*)"))
        .selectExpr("*", f"{cumulative_share} AS covered_share")
    )


def compute_lag_by_company(feed: DataFrame) -> DataFrame:
    """Compute per-company statistics on the lag between trip start and first publication."""

    def to_hours(interval: str) -> str:
        return f"{interval_to_seconds(interval)} / 3600"

    return (
        build_cumulative_histogram(_compute_publication_lags(feed), ["company"], "lag")
        .groupBy("company")
        .agg(
            *alias_exprs(
                trip_count=total("frequency"),
                median_lag_hours=to_hours(quantile("lag", 50)),
                p95_lag_hours=to_hours(quantile("lag", 95)),
                max_lag_hours=to_hours("max(lag)"),
                over_14_days=total(f"if(lag > {literal(SOURCE_LAG)}, frequency, 0)"),
                future_starts=total(f"if(lag < {literal(timedelta(0))}, frequency, 0)"),
            )
        )
    )


def cast_trip_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record cast to the trip schema, listing the fields that failed to cast."""
    return cast_fields(read_feed(spark, data_dir))


def cast_failure_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-field counts of source nulls and nulls caused by cast failures."""
    return summarize_cast_failures(read_feed(spark, data_dir))


def dedup_keep_first_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's first record and the number of duplicates removed."""
    return deduplicate_feed(read_feed(spark, data_dir))


def trip_version_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each trip with its validity period."""
    return build_version_history(read_feed(spark, data_dir))


def source_lag_by_company_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication lag by company, for sizing the lookback window of incremental runs."""
    return compute_lag_by_company(read_feed(spark, data_dir))


def lookback_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of trips published within N days of their start."""
    return compute_lookback_coverage(read_feed(spark, data_dir))
