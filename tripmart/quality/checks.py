"""Data quality checks on staged trips. Failures are reported but never stop a job."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import explode_records, literal, alias_exprs, record
from tripmart.functions.trips import NON_NEGATIVE_FIELDS, UNLISTED_CHARGE, outlier_rules
from tripmart.operators.joins import join_lookup
from tripmart.schemas import DATE
from tripmart.session import scratch_folder
from tripmart.settings import (
    MAX_OUTLIER_PCT,
    OUTLIER_LIMITS,
    REPORTING_PERIOD,
    TOTAL_TOLERANCE,
    OutlierLimits,
    Period,
)
from tripmart.sources.files import Folder
from tripmart.sources.inputs import read_loads, read_trips

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"

# Fields required to identify, date and bill a trip.
CRITICAL_FIELDS = ("trip_id", "trip_start_timestamp", "fare")

# Checks may reference this column. It is computed separately, because combining a distinct count
# with the other aggregates would shuffle all of their aggregation buffers for every row.
DISTINCT_IDS = "distinct_trip_ids"


@dataclass(frozen=True)
class Check:
    """A pass condition and its supporting metrics, all written as SQL aggregates over trips.

    ``layout`` defines the check's entry in the JSON report and defaults to its metrics.
    """

    name: str
    passed: str
    metrics: dict[str, str]
    layout: dict[str, str] | None = None


def zero_count_check(name: str, label: str, conditions: dict[str, str]) -> Check:
    """Require that no row matches any condition. Each count is reported under ``label``."""
    counts = {
        field: f"count_if({condition})" for field, condition in conditions.items()
    }
    detail = {
        field: record(**{label: n}, passed=f"{n} = 0") for field, n in counts.items()
    }
    return Check(
        name, f"{' + '.join(counts.values())} = 0", counts, {"detail": record(**detail)}
    )


def nulls_check(fields: Sequence[str] = CRITICAL_FIELDS) -> Check:
    conditions = {field: f"{field} IS NULL" for field in fields}
    return zero_count_check("nulls_in_critical_fields", "null_count", conditions)


def non_negative_check(fields: Sequence[str] = NON_NEGATIVE_FIELDS) -> Check:
    conditions = {field: f"{field} < 0" for field in fields}
    return zero_count_check("non_negative_values", "negative_count", conditions)


def uniqueness_check() -> Check:
    """Require a unique ``trip_id`` on every row. Null ids count as duplicates."""
    unique = f"coalesce(max({DISTINCT_IDS}), 0)"
    metrics = {
        "total": "count(*)",
        "unique": unique,
        "duplicates": f"count(*) - {unique}",
    }
    return Check("trip_id_uniqueness", f"count(*) = {unique}", metrics)


def temporal_check() -> Check:
    invalid_count = f"count_if({outlier_rules()['end_before_start']})"
    return Check(
        "temporal_coherence",
        f"{invalid_count} = 0",
        {"incoherent_count": invalid_count},
    )


def outlier_check(
    limits: OutlierLimits = OUTLIER_LIMITS, max_pct: float = MAX_OUTLIER_PCT
) -> Check:
    """Require the outlier percentage, rounded to four decimal places, to be below ``max_pct``."""
    rate = f"rint(try_divide({total('is_outlier')} * 1e6, count(*))) / 1e4"
    overall = {"outlier_count": total("is_outlier"), "outlier_rate_pct": rate}
    by_rule = {
        name: f"count_if({rule})" for name, rule in outlier_rules(limits).items()
    }
    return Check(
        "outlier_flags",
        f"{rate} < {max_pct}",
        metrics={**by_rule, **overall},
        layout={**overall, "breakdown": record(**by_rule)},
    )


def consistency_check(tolerance: Decimal = TOTAL_TOLERANCE) -> Check:
    """Count totals that don't match their components. Never fails: unlisted charges are normal."""
    metrics = {"inconsistent_count": f"count_if(abs({UNLISTED_CHARGE}) > {tolerance})"}
    note = (
        "For information only: totals include charges that the source does not itemise."
    )
    layout = {**metrics, "tolerance": f"double({tolerance})", "note": literal(note)}
    return Check("total_consistency", "true", metrics, layout)


def date_range_check(period: Period = REPORTING_PERIOD) -> Check:
    """Require that no trip starts outside the period. Fails on empty input."""
    start_date = literal(period.first_day)
    end_date = literal(period.last_day)
    metrics = {"actual_start": "min(trip_date)", "actual_end": "max(trip_date)"}
    layout = {"expected_start": start_date, "expected_end": end_date, **metrics}
    passed = f"min(trip_date) >= {start_date} AND max(trip_date) <= {end_date}"
    return Check("date_range", passed, metrics, layout)


def standard_checks(
    period: Period = REPORTING_PERIOD, limits: OutlierLimits = OUTLIER_LIMITS
) -> tuple[Check, ...]:
    return (
        nulls_check(),
        non_negative_check(),
        uniqueness_check(),
        temporal_check(),
        outlier_check(limits),
        consistency_check(),
        date_range_check(period),
    )


STANDARD_CHECKS = standard_checks()


def run_checks(
    trips: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS, by: Sequence[str] = ()
) -> DataFrame:
    """Run all checks in one aggregation, over all trips or for each group of ``by``.

    Returns ``row_count`` and one struct column per check: ``passed``, ``metrics``, ``layout``.
    """
    id_counts = trips.groupBy(*by).agg(
        *alias_exprs(**{DISTINCT_IDS: "count(DISTINCT trip_id)"})
    )
    enriched = (
        join_lookup(trips, id_counts, by)
        if by
        else trips.withColumn(DISTINCT_IDS, id_counts.scalar())
    )
    result_exprs = {
        check.name: record(
            passed=f"coalesce({check.passed}, false)",
            metrics=record(**check.metrics),
            layout=record(**(check.layout or check.metrics)),
        )
        for check in checks
    }
    return enriched.groupBy(*by).agg(*alias_exprs(row_count="count(*)", **result_exprs))


def write_report(
    trips: DataFrame, folder: str, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Write the check results as JSON and return them as one row per check and metric."""
    spark = trips.sparkSession
    arrow_table = run_checks(trips, checks).toArrow()
    (results,) = arrow_table.to_pylist()
    entries = [
        {
            "check": c.name,
            "passed": results[c.name]["passed"],
            **results[c.name]["layout"],
        }
        for c in checks
    ]
    failed = [entry["check"] for entry in entries if not entry["passed"]]
    report = {
        "generated_at": datetime.now(UTC).isoformat(),
        "total_records": results["row_count"],
        "summary": {
            "total_checks": len(entries),
            "passed": len(entries) - len(failed),
            "failed": len(failed),
        },
        "checks": entries,
    }
    Folder(spark, folder).write_text(
        REPORT_FILE, json.dumps(report, indent=2, default=str)
    )
    log.info("%d of %d checks failed: %s", len(failed), len(entries), failed)
    return _explode_metrics(spark.createDataFrame(arrow_table), checks)


def _explode_metrics(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = []
    for check in checks:
        for metric in results.schema[check.name].dataType["metrics"].dataType:
            metric_col = f"{check.name}.metrics.`{metric.name}`"
            is_date = metric.dataType == DATE
            rows.append(
                record(
                    check_name=literal(check.name),
                    metric=literal(metric.name),
                    value=f"double({'NULL' if is_date else metric_col})",
                    value_date=f"date({metric_col if is_date else 'NULL'})",
                    passed=f"{check.name}.passed",
                )
            )
    return results.select(explode_records(rows))


def summarize_checks(
    trips: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return one row per check with its status, plus the run's record and pass/fail counts."""
    statuses = (
        record(check_name=literal(c.name), passed=f"{c.name}.passed") for c in checks
    )
    return run_checks(trips, checks).select(
        explode_records(statuses),
        *alias_exprs(total_records="row_count", **_check_count_exprs(checks)),
    )


def _check_count_exprs(checks: Sequence[Check]) -> dict[str, str]:
    passed_count = " + ".join(f"int({check.name}.passed)" for check in checks)
    return {
        "passed_checks": passed_count,
        "failed_checks": f"{len(checks)} - ({passed_count})",
    }


def run_checks_by_load(
    loads: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Run the standard checks per load, so that a bad batch can be identified."""
    checks = standard_checks(period)
    return run_checks(loads, checks, by=["load_no"]).select(
        *alias_exprs(
            load_no="load_no",
            row_count="row_count",
            nulls_ok="nulls_in_critical_fields.passed",
            non_negative_ok="non_negative_values.passed",
            unique_ok="trip_id_uniqueness.passed",
            temporal_ok="temporal_coherence.passed",
            outlier_count="outlier_flags.metrics.outlier_count",
            outliers_ok="outlier_flags.passed",
            inconsistent_count="total_consistency.metrics.inconsistent_count",
            date_range_ok="date_range.passed",
            **_check_count_exprs(checks),
        )
    )


def quality_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks on pending loads, write the JSON report and return all metrics."""
    return write_report(read_loads(spark, data_dir), scratch_folder(spark, "quality"))


def quality_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail summary of the standard checks on the stored trips."""
    return summarize_checks(read_trips(spark, data_dir))


def quality_by_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard check results for each pending load."""
    return run_checks_by_load(read_loads(spark, data_dir))
