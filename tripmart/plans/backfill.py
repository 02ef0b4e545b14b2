"""Backfill a past period to capture late-arriving trips and corrections missed by daily loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.functions.trips import trip_starts_in_period
from tripmart.operators.dedup import deduplicate_wide_rows
from tripmart.operators.joins import prefilter_by_keys, shuffle_join, split_by_keys
from tripmart.operators.materialize import (
    COMPACT_PARQUET_OPTIONS,
    materialize_to_parquet,
)
from tripmart.plans.marts import sum_by_key
from tripmart.plans.model import TripModel
from tripmart.schemas import DAILY_KPIS, FACT_TRIPS, TRIP_FIELDS
from tripmart.session import scratch_folder
from tripmart.settings import OUTLIER_LIMITS, REPORTING_PERIOD, OutlierLimits, Period
from tripmart.sources.feed import TableFeed
from tripmart.sources.inputs import from_text, read_feed
from tripmart.sources.stored_table import StoredTable, distinct_dates

# The reporting period was first loaded the night after it ended.
INITIAL_LOAD_TIME = datetime(2026, 2, 1)

_COMPARED_METRICS = ("total_trips", "active_taxis", "total_revenue")
_VALUES_STRUCT = f"struct({', '.join(TRIP_FIELDS)})"


def backfill(
    model: TripModel,
    source_df: DataFrame,
    period: Period = REPORTING_PERIOD,
    limits: OutlierLimits = OUTLIER_LIMITS,
) -> DataFrame:
    """Upsert the latest version from ``source_df`` of each trip in the period.

    A trip is in the period if either its latest version or its stored row starts in it. The fact
    table is updated in one commit before the marts are refreshed, so rerunning an interrupted
    backfill completes it.

    Returns one row per date that has trips before or after the backfill, with inserted and
    corrected counts and the daily mart's trips, taxis and revenue before and after.
    """
    fact_table = model.fact
    daily_mart = model.marts[DAILY_KPIS.name]
    trips_before_df = fact_table.read()
    daily_before_df = daily_mart.read()
    changes_df = materialize_to_parquet(
        _find_changed_trips(fact_table, from_text(source_df, limits), period),
        **COMPACT_PARQUET_OPTIONS,
    )
    if affected_dates := distinct_dates(changes_df, "explode(touched_dates)"):
        candidates_df, unaffected_df = split_by_keys(
            fact_table.read(affected_dates), changes_df, ["trip_id"]
        )
        unchanged_df = unaffected_df.unionByName(
            shuffle_join(candidates_df, changes_df, ["trip_id"], "left_anti")
        )
        fact_table.replace_dates(
            unchanged_df.unionByName(changes_df.select(*FACT_TRIPS.fields)),
            affected_dates,
        )
    model.refresh_marts()

    count_cols = alias_exprs(
        inserted_trips="bigint(is_new)", corrected_trips="bigint(NOT is_new)"
    )
    report_inputs = [
        trips_before_df.select("trip_date"),
        changes_df.select("trip_date", *count_cols),
    ]
    for suffix, mart_df in (("before", daily_before_df), ("after", daily_mart.read())):
        report_inputs.append(
            mart_df.selectExpr(
                "trip_date",
                *(f"{metric} AS {metric}_{suffix}" for metric in _COMPARED_METRICS),
            )
        )
    metric_cols = (
        f"{metric}_{suffix}"
        for metric in _COMPARED_METRICS
        for suffix in ("before", "after")
    )
    report_df = sum_by_key(["trip_date"], *report_inputs).filter(
        "trip_date IS NOT NULL"
    )
    return report_df.select(
        "trip_date", "inserted_trips", "corrected_trips", *metric_cols
    )


def _find_changed_trips(
    fact_table: StoredTable, versions_df: DataFrame, period: Period
) -> DataFrame:
    """Return the latest version of the period's new or changed trips, with their affected dates."""
    in_period = trip_starts_in_period(period)
    versions_df = versions_df.filter("trip_id IS NOT NULL").select(
        "record_id", *FACT_TRIPS.fields
    )
    trip_id_dfs = [
        df.filter(in_period).select("trip_id")
        for df in (versions_df, fact_table.read(period.days))
    ]
    candidates_df = prefilter_by_keys(
        versions_df, DataFrame.union(*trip_id_dfs), ["trip_id"]
    )
    latest_df = deduplicate_wide_rows(candidates_df, ["trip_id"], ["record_id DESC"])
    latest_df = materialize_to_parquet(latest_df, **COMPACT_PARQUET_OPTIONS)
    stored_df = fact_table.read_for(latest_df).select(
        "trip_id",
        *alias_exprs(old=_VALUES_STRUCT, old_date="trip_date", was_in_period=in_period),
    )
    affected_dates_expr = (
        "if(old IS NULL, array(trip_date), array(trip_date, old_date))"
    )
    return (
        shuffle_join(latest_df, stored_df, ["trip_id"], "left")
        .filter(f"({in_period} OR was_in_period) AND NOT old <=> {_VALUES_STRUCT}")
        .select(
            *FACT_TRIPS.fields,
            *alias_exprs(is_new="old IS NULL", touched_dates=affected_dates_expr),
        )
    )


def backfill_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reporting period from the complete source and report the restated metrics."""
    feed = TableFeed(read_feed(spark, data_dir))
    model = TripModel(spark, scratch_folder(spark, "model"))
    model.fact.insert_new(
        from_text(feed.as_of(INITIAL_LOAD_TIME).published), order=["record_id"]
    )
    model.refresh_marts()
    return backfill(model, feed.published)
