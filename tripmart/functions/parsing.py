"""Parse source strings into typed values. Invalid values become null instead of raising.

Spark's casts are too lenient on their own (``NaN``, ``12d``, a date without a time), so each
cast is guarded by a regex for the allowed source format.
"""

from pyspark.sql.types import DataType

from tripmart.functions.sql import finite_or_null
from tripmart.schemas import DOUBLE, INT, MONEY, STRING, TIMESTAMP

_NUMBER_PATTERN = r"r'\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z'"
_TIMESTAMP_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z'"

# Fast-path formats that cover nearly all values. They cannot overflow, so a direct cast is safe.
_SHORT_INTEGER_PATTERN = r"r'\A-?\d{1,9}\z'"
_SHORT_DECIMAL_PATTERN = r"r'\A-?\d{1,7}(?:\.\d{1,20})?\z'"

_ZERO_PATTERN = r"r'\A[^1-9eE]*+(?:[eE]|\z)'"
_ELEVEN_SIGNIFICANT_DIGITS_PATTERN = r"r'\A[^1-9eE]*+[1-9]\d{9,}[1-9]'"


def _parse_number(
    text: str, fast_path_pattern: str, sql_type: str, fallback: str
) -> str:
    """Cast strings matching ``fast_path_pattern`` directly. Parse other numbers with the
    ``fallback`` expression, in which ``number`` is the value as a double.

    Binding ``number`` with a lambda also keeps the projection out of whole-stage code generation,
    which would fuse fifteen parsers into a method too large for the JVM to JIT-compile and run at
    a third of the speed.
    """
    return f"""CASE
        WHEN {text} RLIKE {fast_path_pattern} THEN CAST({text} AS {sql_type})
        WHEN {text} RLIKE {_NUMBER_PATTERN} THEN transform(array(double({text})), number -> {fallback})[0]
    END"""


def parse_double(text: str) -> str:
    """Parse a finite double."""
    return _parse_number(
        text, _SHORT_DECIMAL_PATTERN, "double", finite_or_null("number")
    )


def parse_money(text: str) -> str:
    """Parse a ``decimal(10,2)``, rounding half away from zero; null on overflow."""
    # Check the magnitude as a double first to avoid decimal arithmetic on huge exponents.
    fallback = f"""CASE
        WHEN abs(number) < 0.001 THEN 0.00
        WHEN abs(number) < 1e9 THEN try_cast({text} AS decimal(10,2))
    END"""
    return _parse_number(text, _SHORT_DECIMAL_PATTERN, "decimal(10,2)", fallback)


def parse_int(text: str) -> str:
    """Parse a 32-bit integer in any notation: accepts ``12.0`` and ``1.2E1`` but not ``12.5``."""
    # Reject values that only look integral as a double because of underflow or precision loss.
    is_integral = f"""number = rint(number)
        AND (number != 0 OR {text} RLIKE {_ZERO_PATTERN})
        AND replace({text}, '.') NOT RLIKE {_ELEVEN_SIGNIFICANT_DIGITS_PATTERN}"""
    fallback = f"if({is_integral}, try_cast(number AS int), NULL)"
    return _parse_number(text, _SHORT_INTEGER_PATTERN, "int", fallback)


def parse_timestamp(text: str) -> str:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` local timestamp with up to six fractional digits."""
    return f"if({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"


_PARSERS = {
    DOUBLE: parse_double,
    MONEY: parse_money,
    INT: parse_int,
    TIMESTAMP: parse_timestamp,
}


def parse_fields(fields: dict[str, DataType]) -> dict[str, str]:
    """Map each field to its parsing expression; string fields pass through unchanged."""
    return {
        name: name if dtype == STRING else _PARSERS[dtype](name)
        for name, dtype in fields.items()
    }
