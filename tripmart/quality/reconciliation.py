"""Reconciliation of trip totals against their components, and of marts against the fact table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tripmart.functions.dates import week_start
from tripmart.functions.measures import money_sum, total
from tripmart.functions.sql import alias_exprs
from tripmart.functions.trips import UNLISTED_CHARGE
from tripmart.operators.materialize import measure
from tripmart.plans.loads import daily_kpis_upsert_query, find_new_trips
from tripmart.plans.marts import sum_by_key, daily_kpis, hourly_kpis, payment_kpis
from tripmart.settings import SURCHARGE, TOTAL_TOLERANCE
from tripmart.sources.inputs import read_loads, read_trips


def find_inconsistent_totals(
    trips: DataFrame,
    surcharge: Decimal = SURCHARGE,
    tolerance: Decimal = TOTAL_TOLERANCE,
) -> DataFrame:
    """Find trips whose total doesn't reconcile after a flat surcharge; add a signed ``residual``.

    A trip is ``overcorrected`` if its total is too low to include the surcharge.
    """
    residual = f"CAST({UNLISTED_CHARGE} - {surcharge} AS decimal(20,2))"
    return trips.select(
        "*", *alias_exprs(residual=residual, overcorrected=f"{residual} < 0")
    ).filter(f"abs(residual) > {tolerance}")


def reconcile_totals(
    trips: DataFrame,
    surcharge: Decimal = SURCHARGE,
    tolerance: Decimal = TOTAL_TOLERANCE,
    top_n: int = 10,
) -> DataFrame:
    """Rank the most frequent absolute residuals, assuming a flat surcharge on every trip.

    Every row also includes the overall counts of inconsistent and overcorrected trips.
    """
    measured = measure(
        find_inconsistent_totals(trips, surcharge, tolerance)
        .groupBy(*alias_exprs(abs_residual="abs(residual)"))
        .agg(
            *alias_exprs(trip_count="count(*)", overcorrected="count_if(overcorrected)")
        ),
        inconsistent_trips=total("trip_count"),
        overcorrected_trips=total("overcorrected"),
    )
    top_residuals = measured.rows.orderBy(desc("trip_count"), "abs_residual").limit(
        top_n
    )
    return top_residuals.selectExpr(
        "row_number() OVER (ORDER BY trip_count DESC, abs_residual) AS residual_rank",
        "abs_residual",
        "trip_count",
        *(f"bigint({count}) AS {name}" for name, count in measured.figures.items()),
    )


def summarize_surcharge_by_segment(
    trips: DataFrame,
    surcharge: Decimal = SURCHARGE,
    tolerance: Decimal = TOTAL_TOLERANCE,
) -> DataFrame:
    """Count matching, surcharged and unexplained trip totals by week, company and payment type."""
    has_no_gap = f"abs(gap) <= {tolerance}"
    has_surcharge = f"abs(gap - {surcharge}) <= {tolerance}"
    return (
        trips.select(
            "company",
            "payment_type",
            *alias_exprs(week_start=week_start("trip_date"), gap=UNLISTED_CHARGE),
        )
        .filter("week_start IS NOT NULL AND gap IS NOT NULL")
        .groupBy("week_start", "company", "payment_type")
        .agg(
            *alias_exprs(
                trip_count="count(*)",
                no_gap_trips=f"count_if({has_no_gap})",
                surcharge_trips=f"count_if({has_surcharge})",
                other_gap_trips=f"count_if(NOT ({has_no_gap} OR {has_surcharge}))",
                total_gap=money_sum("gap"),
            )
        )
    )


def reconcile_marts(
    fact: DataFrame, daily: DataFrame, hourly: DataFrame, payment: DataFrame
) -> DataFrame:
    """Compare per-date totals of the daily, hourly and payment marts with the fact table.

    ``lost_trips`` counts non-outlier trips missing from the payment mart because of a null key.
    """
    totals = [
        fact.groupBy("trip_date").agg(
            *alias_exprs(
                fact_trips="count(*)",
                fact_revenue=money_sum("trip_total"),
                outlier_trips="sum(is_outlier)",
            )
        ),
        daily.selectExpr(
            "trip_date", "total_trips daily_trips", "total_revenue daily_revenue"
        ),
        hourly.selectExpr("trip_date", "total_trips hourly_trips"),
        payment.selectExpr(
            "trip_date", "total_trips payment_trips", "total_revenue payment_revenue"
        ),
    ]
    return sum_by_key(["trip_date"], *totals).selectExpr(
        "*", "fact_trips - outlier_trips - payment_trips AS lost_trips"
    )


def detect_mart_drift(
    stored: DataFrame, rebuilt: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys whose trip count or revenue differs between a stored mart and a full rebuild.

    The usual cause is upserting a batch that covers only part of a day.
    """
    totals = [
        mart.selectExpr(
            *keys,
            f"total_trips AS {prefix}_trips",
            f"total_revenue AS {prefix}_revenue",
        )
        for prefix, mart in (("stored", stored), ("rebuilt", rebuilt))
    ]
    return sum_by_key(keys, *totals).filter(
        "stored_trips != rebuilt_trips OR stored_revenue != rebuilt_revenue"
    )


def inconsistent_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose total doesn't reconcile after a 0.50 surcharge, for investigation."""
    return find_inconsistent_totals(read_trips(spark, data_dir)).selectExpr(
        "trip_id", "company", "payment_type", "trip_total", "residual", "overcorrected"
    )


def daily_mart_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates where the daily mart differs from the fact table after upserting the loads."""
    trips = read_trips(spark, data_dir)
    loads = read_loads(spark, data_dir)
    rebuilt = daily_kpis(
        trips.unionByName(find_new_trips(loads, trips).drop("load_no"))
    )
    return detect_mart_drift(
        daily_kpis_upsert_query(spark, data_dir), rebuilt, ["trip_date"]
    )


def reconcile_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent residuals in trip totals after allowing for a 0.50 surcharge."""
    return reconcile_totals(read_trips(spark, data_dir))


def surcharge_by_segment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unlisted charge by week, company and payment type."""
    return summarize_surcharge_by_segment(read_trips(spark, data_dir))


def mart_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the marts with the fact table by date, accounting for the trips they exclude."""
    trips = read_trips(spark, data_dir)
    return reconcile_marts(
        trips, daily_kpis(trips), hourly_kpis(trips), payment_kpis(trips)
    )
