import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tripmart.functions.parsing import (
    parse_double,
    parse_int,
    parse_money,
    parse_timestamp,
)
from tripmart.functions.text import normalize_name
from tripmart.operators.materialize import from_records
from tripmart.schemas import STRING, build_schema

# Synthetic invalid inputs, all expected to parse as null.
INVALID_NUMBER_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "-",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "$12.50",
        "7,5",
        "4.2.1",
        "1e",
        "12d",
    ]
    + ["0x10", "1 2", "\t12", "12\n", "١٢", "1e999"]
)

DOUBLE_CASES = {
    "12": 12.0,
    " 4.2 ": 4.2,
    "+3.5": 3.5,
    "1.2E+01": 12.0,
    ".5": 0.5,
    "5.": 5.0,
}
MONEY_CASES = {
    "12.5": Decimal("12.50"),
    "0.005": Decimal("0.01"),
    "-0.005": Decimal("-0.01"),
    "1.00499999999999999999999999999999999999999": Decimal("1.00"),
    " +2.675e0 ": Decimal("2.68"),
    "99999999.994": Decimal("99999999.99"),
    "99999999.995": None,
    "0E+50": Decimal(0),
    "1e-999999999": Decimal(0),
}
INT_CASES = {
    "12": 12,
    "12.0": 12,
    " +1.2E1 ": 12,
    "1200e-2": 12,
    "0.0e5": 0,
    "000000000000012": 12,
    "-2147483648": -2147483648,
    "2147483648": None,
    "12.5": None,
    "12.0000000000000000001": None,
    "1e-999": None,
}
TIMESTAMP_CASES = {
    "2025-12-03T08:15:00": datetime(2025, 12, 3, 8, 15),
    "2026-03-08T02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000),
    "2024-02-29T23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    **dict.fromkeys(
        [
            "2025-02-29T08:00:00",
            "2025-12-03T24:00:00",
            "2025-12-03T08:15:60",
            "0000-01-01T00:00:00",
        ]
        + [
            "2025-12-03",
            "2025-12-03 08:15:00",
            " 2025-12-03T08:15:00",
            "2025-12-03T08:15:00Z",
        ]
        + [
            "2025-12-03T08:15:00.",
            "2025-12-03T08:15:00.1234567",
            "2025-12-03T08:15:00\n",
        ]
    ),
}


@pytest.mark.parametrize(
    ("parse", "valid"),
    [
        (parse_double, DOUBLE_CASES),
        (parse_money, MONEY_CASES),
        (parse_int, INT_CASES),
        (parse_timestamp, TIMESTAMP_CASES),
    ],
)
def test_parsers_cast_valid_strings_and_return_null_for_invalid(spark, parse, valid):
    expected = {**INVALID_NUMBER_CASES, **valid}
    input_df = from_records(
        spark, [{"text": text} for text in expected], build_schema({"text": STRING})
    )
    assert (
        dict(input_df.repartition(1).selectExpr("text", parse("text")).collect())
        == expected
    )


def reference_parse_number(text: str) -> tuple:
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None, None, None
    is_small = value.copy_abs() < 10**10
    rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP) if is_small else None
    return (
        float(value) if math.isfinite(float(value)) else None,
        rounded if is_small and abs(rounded) < 10**8 else None,
        (
            int(value)
            if is_small and value == int(value) and -(2**31) <= value < 2**31
            else None
        ),
    )


def test_numeric_parsers_match_decimal_reference_on_random_strings(spark):
    rng = random.Random(8)
    texts = {
        "".join(rng.choices("0000001459999..eE+- ", k=rng.randint(1, 14)))
        for _ in range(20_000)
    }
    input_df = from_records(
        spark, [{"text": text} for text in texts], build_schema({"text": STRING})
    )
    parse_exprs = (parse("text") for parse in (parse_double, parse_money, parse_int))

    parsed = {
        row[0]: row[1:]
        for row in input_df.repartition(2).selectExpr("text", *parse_exprs).collect()
    }

    assert parsed == {text: reference_parse_number(text) for text in texts}


@pytest.mark.parametrize(
    ("name", "folded"),
    [
        ("  Vélorune--TAXI, Inc. ", "velorune taxi inc"),
        ("Vélorune_taxi", "velorune taxi"),
        ("ＦＵＬＬ ﬁve 24/7", "full five 24 7"),
        ("青鹿湾 Cab", "青鹿湾 cab"),
        ("...", ""),
    ],
)
def test_normalize_name_handles_case_punctuation_and_unicode(name, folded):
    assert normalize_name(name) == folded
