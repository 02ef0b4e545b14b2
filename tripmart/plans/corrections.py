"""Detect and merge trip corrections, which the insert-only fact table ignores."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs, concat_matching_names
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import prefilter_by_keys, shuffle_join, split_by_keys
from tripmart.schemas import FACT_TRIPS, LONG, STRING, TRIP_FIELDS
from tripmart.session import scratch_folder
from tripmart.sources.inputs import read_loads, read_trips
from tripmart.sources.stored_table import StoredTable, distinct_dates

CORRECTED_TRIPS = FACT_TRIPS.with_fields(load_no=LONG, merge_action=STRING)

_VALUE_FIELDS = [name for name in TRIP_FIELDS if name != "trip_id"]
_VALUES_STRUCT = f"struct({', '.join(_VALUE_FIELDS)})"


def merge_corrections(table: StoredTable, loads_df: DataFrame) -> None:
    """Upsert the full row from each trip's latest load into a ``CORRECTED_TRIPS`` table.

    A first pass reads only IDs and dates to find the affected date partitions, and only those are
    rewritten. Trips in those partitions that appear in no load are copied without a shuffle. A
    stored row is never overwritten by an older load.
    """
    loads_df = loads_df.filter("trip_id IS NOT NULL")
    matched_df = shuffle_join(
        table.read_for(loads_df), loads_df, ["trip_id"], "left_semi"
    )
    affected_dates = distinct_dates(
        loads_df.select("trip_date").union(matched_df.select("trip_date")), "trip_date"
    )

    candidates_df, unaffected_df = split_by_keys(
        table.read(affected_dates), loads_df, ["trip_id"]
    )
    stored_df = candidates_df.selectExpr(
        "trip_id", "struct(*) AS old", f"{_VALUES_STRUCT} AS old_values"
    )
    latest_df = deduplicate(loads_df, ["trip_id"], ["load_no DESC"])
    incoming_cols = ", ".join([*FACT_TRIPS.fields, "load_no"])
    action_expr = f"""CASE
        WHEN old IS NULL THEN 'inserted' WHEN old_values <=> {_VALUES_STRUCT} THEN 'unchanged'
        ELSE 'updated'
    END"""
    merged_row_expr = f"""if(load_no IS NULL OR load_no <= old.load_no,
        old, struct({incoming_cols}, {action_expr} AS merge_action))"""
    merged_df = shuffle_join(stored_df, latest_df, ["trip_id"], "full").select(
        *alias_exprs(winner=merged_row_expr)
    )
    table.replace_dates(
        merged_df.select("winner.*").unionByName(unaffected_df), affected_dates
    )


def find_ignored_corrections(trips_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the loaded rows that differ from the version an insert-only fact table retains."""
    loads_df = loads_df.filter("trip_id IS NOT NULL")
    stored_df = prefilter_by_keys(
        trips_df.selectExpr("trip_id", f"{_VALUES_STRUCT} original"),
        loads_df,
        ["trip_id"],
    )
    # Trip IDs are unique within a load, so each window partition has at most one row per load.
    first_version_expr = (
        f"first({_VALUES_STRUCT}) OVER (PARTITION BY trip_id ORDER BY load_no)"
    )
    change_conditions = {
        name: f"NOT {name} <=> stored.{name}" for name in _VALUE_FIELDS
    }
    return (
        shuffle_join(loads_df, stored_df, ["trip_id"], "left")
        .selectExpr("*", f"coalesce(original, {first_version_expr}) AS stored")
        .select(
            "trip_id",
            "load_no",
            *alias_exprs(
                changed_fields=concat_matching_names(change_conditions),
                stored_total="stored.trip_total",
                loaded_total="trip_total",
                total_change="CAST(trip_total - stored.trip_total AS decimal(20,2))",
            ),
        )
        .filter("changed_fields != ''")
    )


def fact_merge_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips with all corrections applied and the merge action for each."""
    table = StoredTable(spark, scratch_folder(spark, "merge"), CORRECTED_TRIPS)
    trips_df = read_trips(spark, data_dir)
    table.append(
        trips_df.selectExpr("*", "NULL AS load_no", "'unchanged' AS merge_action")
    )
    merge_corrections(table, read_loads(spark, data_dir))
    return table.read().selectExpr(*TRIP_FIELDS, "load_no", "merge_action")


def ignored_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections dropped by first-write-wins loading and their revenue impact."""
    return find_ignored_corrections(
        read_trips(spark, data_dir), read_loads(spark, data_dir)
    )
