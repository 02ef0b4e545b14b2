"""Incrementally update the payment mart as the source publishes corrections.

An append-only ledger gets one entry for each new version of a trip and a reversal for the version
it replaces. The mart is the sum of these entries. An entry and its reversal are committed
atomically, and a version that isn't newer than the one in the ledger is ignored.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.measures import cents_to_money, to_cents, total
from tripmart.functions.sql import explode_records, alias_exprs, record
from tripmart.functions.trips import IS_CLEAN, CORE_FIELDS
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import shuffle_join
from tripmart.plans.marts import sum_by_key
from tripmart.plans.model import refresh
from tripmart.schemas import FACT_TRIPS, INT, LONG, PAYMENT_KPIS, TableSpec
from tripmart.session import scratch_folder
from tripmart.sources.inputs import from_text, read_feed
from tripmart.sources.stored_table import StoredTable
from tripmart.streaming.runner import replay

_AMOUNTS = {"total_revenue": "trip_total", "total_tips": "tips", "total_fare": "fare"}
_TRIP_FIELDS = ("trip_id", *PAYMENT_KPIS.key, *_AMOUNTS.values(), "is_outlier")
_VERSION_FIELDS = ("record_id", *_TRIP_FIELDS)

PAYMENT_LEDGER = TableSpec(
    "payment_ledger",
    {
        "record_id": LONG,
        **{name: FACT_TRIPS.fields[name] for name in _TRIP_FIELDS},
        "sign": INT,
    },
    ("record_id", "sign"),
    "trip_date",
    looked_up_by=("trip_id",),
)


def build_ledger_entries(versions_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build entries that record each trip's latest version and reverse the one it supersedes."""
    latest_df = deduplicate(versions_df, ["trip_id"], ["record_id DESC"])
    existing_df = deduplicate(
        ledger.filter("sign = 1"), ["trip_id"], ["record_id DESC"]
    )
    entries = [
        record(**{name: name for name in _VERSION_FIELDS}, sign="1"),
        record(**{name: f"old.{name}" for name in _VERSION_FIELDS}, sign="-1"),
    ]
    return (
        shuffle_join(
            latest_df,
            existing_df.selectExpr("trip_id", "struct(*) AS old"),
            ["trip_id"],
            "left",
        )
        .filter("old IS NULL OR old.record_id < record_id")
        .select(explode_records(entries))
        .filter("record_id IS NOT NULL")
    )


def compute_balances(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger into the payment mart, dropping groups with no remaining trips."""
    return _aggregate_deltas(ledger).filter("total_trips > 0")


def _apply_ledger_entries(mart: DataFrame, added: DataFrame) -> DataFrame:
    return sum_by_key(PAYMENT_KPIS.key, mart, _aggregate_deltas(added)).filter(
        "total_trips > 0"
    )


def _aggregate_deltas(ledger: DataFrame) -> DataFrame:
    sums = {
        name: cents_to_money(total(f"sign * {to_cents(field)}"))
        for name, field in _AMOUNTS.items()
    }
    return (
        ledger.filter(IS_CLEAN)
        .dropna(subset=PAYMENT_KPIS.key)
        .groupBy(*PAYMENT_KPIS.key)
        .agg(*alias_exprs(total_trips=total("sign"), **sums))
    )


def track_payments(
    feed: DataFrame, ledger: StoredTable, mart: StoredTable
) -> DataStreamWriter:
    """Append the raw feed's trip versions to the ledger and refresh the affected mart dates."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.append(build_ledger_entries(batch_df, ledger.look_up(batch_df)))
        refresh(mart, ledger, compute_balances, _apply_ledger_entries)

    versions_df = from_text(feed.filter("trip_id IS NOT NULL")).selectExpr(
        *_VERSION_FIELDS
    )
    return versions_df.writeStream.foreachBatch(process_batch)


def stream_payment_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with restarts and return the payment mart for the latest trip versions."""
    root = scratch_folder(spark, "stream")
    ledger = StoredTable(spark, root, PAYMENT_LEDGER)
    mart = StoredTable(spark, root, PAYMENT_KPIS)
    mart.create()
    feed = read_feed(spark, data_dir).select(
        "record_id", "payment_type", "company", *CORE_FIELDS
    )
    replay(feed, "record_id", partial(track_payments, ledger=ledger, mart=mart), root)
    return mart.read()
