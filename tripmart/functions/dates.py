"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and
shift timestamps around daylight-saving transitions. These expressions avoid that conversion.
"""

from datetime import timedelta

from tripmart.functions.sql import literal
from tripmart.settings import Period


def week_start(date_expr: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date_expr}, weekday({date_expr}))"


def floor_time(timestamp: str, minutes: int) -> str:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    offset = (
        f"int((hour({timestamp}) * 60 + minute({timestamp})) div {minutes} * {minutes})"
    )
    return (
        f"(CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, 0, {offset}))"
    )


def interval_to_seconds(interval: str) -> str:
    """Convert the interval between two timestamps to fractional seconds."""
    return f"double(CAST({interval} AS decimal(18,6)))"


def timestamp_in_period(timestamp: str, period: Period) -> str:
    """Test whether a timestamp is in the period, as a range predicate for Parquet pushdown."""
    end_exclusive = period.start + timedelta(days=len(period.days))
    return f"({timestamp} >= {literal(period.start)} AND {timestamp} < {literal(end_exclusive)})"


def date_in_period(date_expr: str, period: Period) -> str:
    return f"({date_expr} >= {literal(period.first_day)} AND {date_expr} <= {literal(period.last_day)})"
