"""Row-level trip expressions: calendar fields, ratios, outlier rules and amount discrepancies."""

from tripmart.functions.dates import timestamp_in_period, date_in_period
from tripmart.functions.sql import any_of, finite_or_null
from tripmart.settings import OUTLIER_LIMITS, OUTSIDE_CITY, OutlierLimits, Period

IS_CLEAN = "is_outlier = 0"

# Amounts and measures that must be non-negative.
NON_NEGATIVE_FIELDS = (
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "trip_miles",
    "trip_seconds",
)

# The minimum set of columns required to compute the derived fields.
CORE_FIELDS = (
    "trip_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "trip_total",
)

# The trip total minus its itemised components, as an exact decimal; null if any input is null.
UNLISTED_CHARGE = "(trip_total - (fare + tips + tolls + extras))"


def outlier_rules(limits: OutlierLimits = OUTLIER_LIMITS) -> dict[str, str]:
    """Return the outlier predicates, keyed by the rule names used in reports."""
    return {
        "trip_seconds_gt_3h": f"trip_seconds > {limits.max_seconds}",
        "trip_miles_gt_100": f"trip_miles > {limits.max_miles}",
        "negative_fare": "fare < 0",
        "end_before_start": "trip_end_timestamp < trip_start_timestamp",
    }


def derived_fields(limits: OutlierLimits = OUTLIER_LIMITS) -> dict[str, str]:
    """Return expressions for the six columns added in staging.

    Monday is weekday 0. Null values never trigger an outlier rule.
    """
    return {
        "trip_date": "date(trip_start_timestamp)",
        "trip_hour": "hour(trip_start_timestamp)",
        "trip_weekday": "weekday(date(trip_start_timestamp))",
        "revenue_per_mile": _rounded_ratio("trip_total", "trip_miles"),
        "tip_rate": _rounded_ratio("tips", "fare"),
        "is_outlier": f"int({any_of(outlier_rules(limits).values())})",
    }


def _rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round half to even at four decimals; null unless the denominator is positive."""
    return finite_or_null(
        f"rint(double({numerator}) / if({denominator} > 0, double({denominator}), NULL) * 1e4) / 1e4"
    )


def area_or_outside(area_col: str) -> str:
    return f"coalesce({area_col}, {OUTSIDE_CITY})"


PICKUP_AREA = area_or_outside("pickup_community_area")
DROPOFF_AREA = area_or_outside("dropoff_community_area")


def trip_starts_in_period(period: Period) -> str:
    """Build a predicate for trips that start in the period.

    The two filters are deliberately redundant: the date enables partition pruning on stored
    tables, and the timestamp enables row group skipping in files without the date column.
    """
    return f"{date_in_period('trip_date', period)} AND {timestamp_in_period('trip_start_timestamp', period)}"
