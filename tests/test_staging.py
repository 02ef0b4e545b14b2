import json
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter

import pytest

from tests.support import create_input_df, record, collect_sorted_rows, write_inputs
from tripmart import catalog
from tripmart.plans.staging import UNREADABLE_PAGES, StagingReport, stage_folder
from tripmart.schemas import STAGING
from tripmart.settings import OutlierLimits
from tripmart.sources.inputs import from_text
from tripmart.sources.pages import (
    raw_records,
    read_page_files,
    split_pages,
    with_fields,
)
from tripmart.sources.stored_table import StoredTable

# Each case is (overrides to the default record, expected derived fields).
DERIVED_FIELD_CASES = [
    (
        {},
        {
            "trip_date": date(2025, 12, 3),
            "trip_hour": 8,
            "trip_weekday": 2,
            "revenue_per_mile": 3.25,
            "tip_rate": 0.2,
            "is_outlier": 0,
        },
    ),
    ({"trip_seconds": "10800"}, {"is_outlier": 0}),
    ({"trip_seconds": "10801"}, {"is_outlier": 1}),
    ({"trip_miles": "100"}, {"is_outlier": 0}),
    ({"trip_miles": "100.01"}, {"is_outlier": 1}),
    ({"fare": "0"}, {"is_outlier": 0, "tip_rate": None}),
    ({"fare": "-1"}, {"is_outlier": 1, "tip_rate": None}),
    ({"end": "2025-12-03T08:15:00"}, {"is_outlier": 0}),
    ({"end": "2025-12-03T08:00:00"}, {"is_outlier": 1}),
    ({"trip_seconds": None}, {"is_outlier": 0}),
    ({"trip_seconds": None, "trip_miles": "101"}, {"is_outlier": 1}),
    ({"trip_miles": "0"}, {"is_outlier": 0, "revenue_per_mile": None}),
    ({"trip_miles": "NaN"}, {"is_outlier": 0, "revenue_per_mile": None}),
    ({"trip_miles": "1e-320"}, {"revenue_per_mile": None}),
    ({"tips": "1", "fare": "32"}, {"tip_rate": 0.0312}),
    ({"tips": "30"}, {"tip_rate": 3.0}),
    ({"start": "n/a"}, {"trip_date": None, "trip_hour": None, "trip_weekday": None}),
]


@pytest.fixture(scope="module")
def derived(spark):
    records = [
        record(str(index), **overrides)
        for index, (overrides, _) in enumerate(DERIVED_FIELD_CASES)
    ]
    trips_df = from_text(create_input_df(spark, "trip_feed", records))
    return {row.trip_id: row for row in trips_df.collect()}


@pytest.fixture
def tables(spark, tmp_path):
    """Return the staging table and the unreadable pages table."""
    return [
        StoredTable(spark, str(tmp_path / "_out"), spec)
        for spec in (STAGING, UNREADABLE_PAGES)
    ]


@pytest.mark.parametrize(
    "case",
    range(len(DERIVED_FIELD_CASES)),
    ids=lambda n: str(DERIVED_FIELD_CASES[n][0]),
)
def test_derived_fields(derived, case):
    _, expected = DERIVED_FIELD_CASES[case]
    assert {name: derived[str(case)][name] for name in expected} == expected


def test_outlier_limits_are_configurable(spark):
    trips_df = from_text(
        create_input_df(spark, "trip_feed", [record()]), OutlierLimits(max_miles=3)
    )
    assert collect_sorted_rows(trips_df, "is_outlier") == [(1,)]


def test_staging_keeps_first_record_and_reports_duplicates_and_bad_pages(
    tables, tmp_path, caplog
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    # The last two page bodies simulate failed downloads.
    bodies = {
        9_999: json.dumps(
            [record("a", note="kept"), record("a", tips="5"), record(None)]
        ),
        10_000: json.dumps(
            [record("a", tips="9"), record("b", fare="-1"), record(None)]
        ),
        3: "[]",
        4: json.dumps([record("c")])[:-5],
        5: "",
    }
    for page_no, body in bodies.items():
        (raw_dir / f"page_{page_no:04d}.json").write_text(body)
    (raw_dir / "notes.json").write_text(json.dumps([record("no page")]))
    staging_table, unreadable_table = tables

    report = stage_folder(str(raw_dir), staging_table, unreadable_table)

    assert report == StagingReport(
        6, 2, 3, 1, latest_start=datetime(2025, 12, 3, 8, 15)
    )
    assert (
        f"2 unreadable pages need fetching again; see {unreadable_table.folder.path}"
        in caplog.text
    )
    assert collect_sorted_rows(unreadable_table.read()) == [(4,), (5,)]
    assert report.duplicates_removed == 3
    stored_df = staging_table.read().selectExpr(
        "trip_id", "tips", "extra_fields['note']"
    )
    assert collect_sorted_rows(stored_df) == [
        (None, 2, None),
        ("a", 2, "kept"),
        ("b", 2, None),
    ]


def test_mutated_page_parsing_matches_reference_json_parser(spark):
    # Fuzz a synthetic page by truncating it, or deleting, inserting or replacing one character,
    # at every offset.
    page = '[{"trip_id": "a\\n", "at": {"xy": [1.5, null]}, "n": true}, {}, {"trip_id": "b"}]'
    bodies = [page[:end] for end in range(len(page))] + [
        page[:offset] + replacement + page[offset + num_removed :]
        for offset in range(len(page) + 1)
        for num_removed in (0, 1)
        for replacement in ["", *"[]{}\"',:\\ x0\n\0/"]
    ]

    def parse_trip_ids(body: str) -> list | None:
        try:
            return [entry.get("trip_id") for entry in json.loads(body)]
        except (ValueError, AttributeError):
            return None

    rows = [{"page_no": page_no, "body": body} for page_no, body in enumerate(bodies)]
    split_df = split_pages(create_input_df(spark, "raw_pages", rows)).filter("readable")
    actual = dict.fromkeys(bodies)
    by_page = groupby(
        collect_sorted_rows(with_fields(split_df.drop("readable"), "trip_id")),
        itemgetter(0),
    )
    actual.update(
        {bodies[page_no]: [row[2] for row in records] for page_no, records in by_page}
    )
    assert actual == {body: parse_trip_ids(body) for body in bodies}


@pytest.mark.parametrize(
    "name", ["stage_raw_pages", "compact_raw_pages", "stream_pages_refresh"]
)
def test_every_unreadable_page_is_stored(spark, tmp_path, monkeypatch, name):
    # Simulate truncated downloads alongside one valid page.
    truncated_pages = [
        {"page_no": 50 * index, "body": '[{"trip_id": "a'} for index in range(700)
    ]
    write_inputs(
        tmp_path,
        raw_pages=[
            *truncated_pages,
            {"page_no": 16_384, "body": json.dumps([record()])},
        ],
    )
    query = catalog.queries()[name]
    root = str(tmp_path / "root")
    monkeypatch.setattr(f"{query.__module__}.scratch_folder", lambda *_: root)

    assert query(spark, str(tmp_path)).count() == 1

    stored_rows = collect_sorted_rows(StoredTable(spark, root, UNREADABLE_PAGES).read())
    assert stored_rows == [(page["page_no"],) for page in truncated_pages]


def test_page_number_filter_prunes_files(spark, tmp_path):
    for name, body in {
        "page_0001.json": "[]",
        "page_0002.json": "[",
        "page_0003.json": "",
    }.items():
        (tmp_path / name).write_text(body)
    pages_df = read_page_files(spark, str(tmp_path))
    # Delete the first page so the query fails if that file is not pruned.
    (tmp_path / "page_0001.json").unlink()

    assert collect_sorted_rows(pages_df.filter("pmod(page_no, 4) IN (2, 3)")) == [
        (2, "["),
        (3, ""),
    ]


def test_non_string_values_preserve_raw_json_text(spark):
    values = [
        "12.50",
        "1.2E+01",
        "17031081500.0",
        "1.10",
        "1.1",
        "-0",
        "1e999",
        "7",
        "true",
    ]
    values += ['{"a":1.50,"b":"2.50"}', '["x",1.50]']
    company_json = r'"says \": 1.50, and \\"'
    bodies = [
        f'[{{"company": {company_json}, "trip_id" : {value} }}]' for value in values
    ]
    pages = [{"page_no": page_no, "body": body} for page_no, body in enumerate(bodies)]
    split_df = split_pages(create_input_df(spark, "raw_pages", pages))

    expected = [
        (page_no, value, json.loads(company_json))
        for page_no, value in enumerate(values)
    ]
    for records_df in (
        raw_records(split_df),
        with_fields(split_df, "trip_id", "company"),
    ):
        assert (
            collect_sorted_rows(records_df, "page_no", "trip_id", "company") == expected
        )


def test_staging_returns_report_when_no_page_is_readable(tables, tmp_path):
    (tmp_path / "page_0001.json").write_text('{"error": true}')
    assert stage_folder(str(tmp_path), *tables) == StagingReport(
        0, 1, 0, 0, latest_start=None
    )


@pytest.mark.parametrize("folder", [".", "absent"])
def test_staging_fails_without_pages(tables, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        stage_folder(str(tmp_path / folder), *tables)
