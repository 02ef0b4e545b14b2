import hashlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import assert_matches_sql, documents
from tests.support import physical_plan, collect_sorted_rows
from tripmart.llm.dedup import exact
from tripmart.llm.dedup.exact import Snapshot, deduplicate, deduplicate_batch
from tripmart.llm.dedup.fuse_filter import FuseFilter


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)
    fuse_filter = FuseFilter.of(np.repeat(keys[:size], 2))

    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.5 / 256
    assert fuse_filter.cells.nbytes <= 1.2 * size + 200


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(spark, exact.exact_dedup_query, exact.EQUAL_TEXTS_SQL, sample)


def test_edge_case_rows(spark, any_route):
    long_text = "Long text " * 300_000
    rows = [(1, "Same"), (9, "sAME"), (5, "same"), (None, "same"), (6, "same ")]
    rows += [
        (2, None),
        (8, ""),
        (3, "É"),
        (4, "é"),
        (-7, long_text),
        (7, long_text.upper()),
    ]
    rows += [(10, "repeated"), (10, "repeated"), (None, "no id")]

    result_df = deduplicate(documents(spark, rows), batches=3)

    assert collect_sorted_rows(result_df.drop("digest")) == [
        (None, None, 1, True),
        (None, 9, 4, False),
        (-7, 7, 2, False),
        (1, 9, 4, False),
        (2, 8, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 9, 4, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (9, 9, 4, True),
        *[(10, 10, 2, True)] * 2,
    ]
    assert (1, hashlib.sha256(b"same").digest()) in collect_sorted_rows(
        result_df, "doc_id", "digest"
    )


def test_empty_table(spark):
    assert deduplicate(documents(spark, [])).isEmpty()


def test_hash_collisions_are_resolved_by_comparing_text(spark, tmp_path, monkeypatch):
    def hash_by_first_letter(docs):
        return docs.selectExpr(
            "doc_id", "CAST(left(text, 1) AS binary) AS digest", "text"
        )

    monkeypatch.setattr(exact, "_digested", hash_by_first_letter)
    snapshot = Snapshot.seal(
        documents(spark, [(1, "apple"), (2, "ant")]), str(tmp_path)
    )
    batch_df = documents(
        spark, [(3, "apple"), (4, "acorn"), (5, "acorn"), (6, "axe"), (7, "bee")]
    )

    assert collect_sorted_rows(
        deduplicate_batch(batch_df, [snapshot]).drop("digest")
    ) == [
        (3, 1, True),
        (4, 5, False),
        (5, 5, False),
        (6, 6, False),
        (7, 7, False),
    ]


def test_snapshot_is_immutable_and_not_shuffled_on_lookup(spark, tmp_path):
    Snapshot.seal(documents(spark, [(1, "Stored")]), str(tmp_path))
    with pytest.raises((AnalysisException, FileExistsError)):
        Snapshot.seal(documents(spark, [(2, "other")]), str(tmp_path))

    snapshot = Snapshot.open(spark, str(tmp_path))
    matched_df = snapshot.look_up(
        exact._digested(documents(spark, [(3, "STORED"), (4, "new")]))
    )

    assert (
        collect_sorted_rows(snapshot.texts, "doc_id")
        == collect_sorted_rows(matched_df, "doc_id")
        == [(1,)]
    )
    assert "Exchange" not in physical_plan(matched_df).partition("Bucketed: true")[0]
