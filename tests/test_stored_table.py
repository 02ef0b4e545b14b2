from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import physical_plan, collect_sorted_rows
from tripmart.limits import SMALL_TABLE_ROWS
from tripmart.operators.joins import shuffle_join
from tripmart.operators.materialize import from_records
from tripmart.schemas import DATE, LONG, STRING, TableSpec
from tripmart.session import override_conf
from tripmart.sources.stored_table import StoredTable

SALES = TableSpec(
    "sales", {"day": DATE, "shop": STRING, "amount": LONG}, ("day", "shop"), "day"
)
TOTALS = TableSpec(
    "totals", {"day": DATE, "count": LONG}, ("day",), "day", calendar_sized=True
)
SHOPS = TableSpec("shops", SALES.fields, ("shop",))
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
INITIAL_ROWS = [(MONDAY, "a", 1), (MONDAY, "b", 2), (TUESDAY, "a", 3)]


@pytest.fixture
def sales(spark):
    def create_df(*rows):
        return from_records(
            spark, [dict(zip(SALES.fields, row)) for row in rows], SALES.schema
        )

    return create_df


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SALES)


def test_read_raises_before_create_and_is_empty_after(reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    reopen().create()
    assert reopen().read().schema == SALES.schema
    assert reopen().read().isEmpty()


def test_upsert_updates_matching_keys_and_preserves_other_rows(
    reopen, sales, either_route
):
    reopen().append(sales(*INITIAL_ROWS, (None, "undated", 4)))
    reopen().upsert(sales((MONDAY, "a", 10), (MONDAY, "a ", 11)))

    expected = [
        (None, "undated", 4),
        (MONDAY, "a", 10),
        (MONDAY, "a ", 11),
        *INITIAL_ROWS[1:],
    ]
    assert collect_sorted_rows(reopen().read()) == expected
    assert collect_sorted_rows(reopen().read([TUESDAY, None])) == [
        expected[0],
        expected[-1],
    ]

    reopen().compact()
    assert collect_sorted_rows(reopen().read()) == expected
    assert len(reopen().unused_folders()) == 2


@pytest.mark.parametrize("small_table_rows", [0, 100])
def test_insert_new_skips_existing_and_null_keys(
    spark, reopen, sales, small_table_rows
):
    reopen().append(sales(*INITIAL_ROWS))
    with override_conf(spark, {SMALL_TABLE_ROWS.setting: small_table_rows}):
        batch_df = sales((MONDAY, "a", 10), (TUESDAY, "b", 11), (TUESDAY, None, 12))
        write_metrics = reopen().insert_new(batch_df, added="sum(amount)")

    assert write_metrics == {"rows": 1, "added": 11}
    assert collect_sorted_rows(reopen().read()) == [*INITIAL_ROWS, (TUESDAY, "b", 11)]


def test_insert_new_deduplicates_batch_keeping_first_row_per_key(reopen, sales):
    reopen().insert_new(
        sales(*((MONDAY, "a", amount) for amount in (2, 1, 3))), order=["amount"]
    )
    assert collect_sorted_rows(reopen().read()) == [(MONDAY, "a", 1)]


def test_large_table_lookup_does_not_shuffle_existing_keys(spark, tmp_path, sales):
    def create_shops_df(*names: str):
        return sales(*((MONDAY, name, 1) for name in names))

    table = StoredTable(spark, str(tmp_path / "with space"), SHOPS)
    with override_conf(spark, {SMALL_TABLE_ROWS.setting: 0}):
        insert_counts = [
            table.insert_new(create_shops_df(*names))["rows"]
            for names in ("ab", "bc", "ab", "acd")
        ]
        joined_df = shuffle_join(
            create_shops_df("d", "e"),
            table.look_up(create_shops_df("d")),
            ["shop"],
            "left_anti",
        )
        assert (insert_counts, collect_sorted_rows(joined_df, "shop")) == (
            [2, 1, 0, 1],
            [("e",)],
        )
        plan = physical_plan(joined_df).split("== Initial Plan ==")[-1]
        bucketed_side_plan = plan[: plan.index("Bucketed: true")].rpartition("Sort [")[
            2
        ]
        assert "Exchange" not in bucketed_side_plan

        table.replace(create_shops_df("a"))
        assert table.insert_new(create_shops_df("a", "b"))["rows"] == 1
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_upsert_into_large_unpartitioned_table_writes_only_batch_rows(
    spark, tmp_path, sales
):
    table = StoredTable(spark, str(tmp_path), SHOPS)
    table.append(sales(*((None, name, 0) for name in "abcde")))
    rows_written = []
    with override_conf(spark, {SMALL_TABLE_ROWS.setting: 0}):
        for amount, name in enumerate("aaf", start=1):
            rows_written.append(table.upsert(sales((None, name, amount)))["rows"])
            assert (None, name, amount) in collect_sorted_rows(table.read())

    assert rows_written == [1, 1, 6]
    assert collect_sorted_rows(table.read(), "shop", "amount") == [
        *zip("abcdef", [2, 0, 0, 0, 0, 3])
    ]


def test_writes_are_atomic_and_reads_are_snapshot_isolated(reopen, sales):
    reopen().append(sales(*INITIAL_ROWS), {"load_no": 1})
    snapshot_df = reopen().read()
    failing_df = snapshot_df.selectExpr(
        "day", "shop", "if(amount = 3, raise_error('boom'), 0) AS amount"
    )

    with pytest.raises(PySparkException, match="boom"):
        reopen().replace(failing_df, {"load_no": 2})
    assert collect_sorted_rows(reopen().read()) == INITIAL_ROWS
    assert reopen().snapshot().notes == {"load_no": 1}

    reopen().recreate()
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_write_conflict_raises_and_preserves_first_commit(reopen, sales, monkeypatch):
    stale_writer = reopen()
    monkeypatch.setattr(
        stale_writer, "snapshot", lambda snapshot=stale_writer.snapshot(): snapshot
    )
    reopen().append(sales(*INITIAL_ROWS))

    with pytest.raises(FileExistsError):
        stale_writer.append(sales((TUESDAY, "z", 0)))
    assert collect_sorted_rows(reopen().read()) == INITIAL_ROWS
    assert stale_writer.folder.names("_draft-*") == []


def test_read_by_date_prunes_partitions_of_large_table(reopen, sales, cluster_routes):
    reopen().append(sales(*INITIAL_ROWS))
    assert "PartitionFilters: [isnotnull(day" in physical_plan(reopen().read([TUESDAY]))


def test_read_by_date_handles_extreme_dates(reopen, sales, either_route):
    days = [date.min, date(1582, 10, 10), date.max]
    reopen().append(sales(*((day, "a", 1) for day in days)))
    assert collect_sorted_rows(reopen().read(days), "day") == [(day,) for day in days]
