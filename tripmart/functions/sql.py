"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | bool | int | float | Decimal | date | datetime | timedelta | None


def alias_exprs(**expressions: str) -> list[Column]:
    """Turn ``name=expression`` pairs into columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: Value) -> str:
    """Render a Python value as a typed SQL literal. Timestamps ignore the session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():f}' SECOND"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def null_safe_isin(expression: str, values: Iterable[Value]) -> str:
    """Test membership in a list that may be empty or contain ``None``; the result is never null."""
    values = list(values)
    literals = ", ".join(literal(value) for value in values if value is not None)
    in_predicate = f"{expression} IN ({literals})" if literals else "false"
    null_check = "IS NULL OR" if None in values else "IS NOT NULL AND"
    return f"({expression} {null_check} {in_predicate})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, treating null as false."""
    return f"coalesce({' OR '.join(conditions)}, false)"


def record(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def explode_records(records: Iterable[str]) -> Column:
    """Emit one row per ``record`` struct, avoiding a union and its repeated scans."""
    return expr(f"inline(array({', '.join(records)}))")


def concat_matching_names(conditions: dict[str, str]) -> str:
    """Join the names whose condition is true into a sorted, comma-separated string."""
    entries = (
        f"if({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(entries)})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above every other double."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; null where the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"
