import csv
from decimal import Decimal

import pytest

from tests.awkward_data import COMPANIES
from tests.support import collect_sorted_rows
from tripmart.operators.materialize import from_records
from tripmart.schemas import DOUBLE, LONG, MONEY, STRING, TableSpec, build_schema
from tripmart.session import override_conf
from tripmart.sources.csv_files import read_csv, read_numbered_csv, write_csv

PRICES = TableSpec(
    "prices", {"name": STRING, "note": STRING, "price": MONEY}, ("name",)
)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_export_writes_single_sorted_file_and_preserves_text(
    spark, tmp_path, cluster_routes, line_breaks
):
    texts = [*COMPANIES, "\ttab", '"', "ends in \\", "\r", "nul\0"]
    texts = [text for text in texts if line_breaks or not set(text) & set("\r\n")]
    rows = sorted(
        ((text, n) for text in texts for n in range(3)), key=lambda r: (-r[1], r[0])
    )
    df = from_records(
        spark,
        [{"text": text, "n": n} for text, n in rows[::-1]],
        build_schema({"text": STRING, "n": LONG}),
    )
    (tmp_path / "out.csv").write_text("an earlier export")

    csv_file = write_csv(df, ["n DESC", "text"], str(tmp_path), "out.csv")

    assert csv_file.rows == len(rows)
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["out.csv"]
    with open(tmp_path / "out.csv", newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [
            ["text", "n"],
            *([text, str(n)] for text, n in rows),
        ]
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        numbered_rows = collect_sorted_rows(
            read_numbered_csv(spark, csv_file), "line_no", "text", "n"
        )
    assert numbered_rows == [
        (line_no, *row) for line_no, row in enumerate(rows, start=1)
    ]


def test_csv_export_writes_doubles_without_scientific_notation(spark, tmp_path):
    cells = [
        "-12345678.25",
        "-0.00012",
        "0.0",
        "0.00000001",
        "41.5",
        "10000000.0",
        "12345678.0",
    ]
    cells += ["12345678.25", "15" + "0" * 299 + ".0"]
    records = [{"miles": float(cell)} for cell in cells]
    df = from_records(spark, records, build_schema({"miles": DOUBLE}))

    csv_file = write_csv(df, ["miles"], str(tmp_path), "out.csv")

    assert (tmp_path / "out.csv").read_text().split() == ["miles", *cells]
    assert collect_sorted_rows(read_csv(spark, csv_file)) == collect_sorted_rows(df)


def prices(spark, *rows):
    records = [
        {"name": name, "note": note, "price": Decimal(price)}
        for name, note, price in rows
    ]
    return from_records(spark, records, PRICES.schema)
