import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, sort_rows, random_words
from tests.support import collect_sorted_rows, sample_dir
from tripmart.llm.corpus import filter_documents
from tripmart.llm.tokens import bpe
from tripmart.llm.tokens.vocabularies import resolve_tokenizer_path

STAGES = dict(corpus_pipeline.STAGES)

EXPECTED_DROPPED_IDS = {
    "toxicity": {1},
    "exact_dedup": {2, 7},
    "jaccard_join": {3, 5},
    "decontamination": {6},
}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def planted(data_dir) -> list[tuple]:
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    exact_dup_text = " ".join(random_words(2, 100))
    near_dup_text = " ".join(random_words(4, 100))
    return [
        # Synthetic toxic text, built from words labelled as toxic in the sample data.
        (
            1,
            "what a worthless clown, pure trash from a pathetic idiot and a stupid moron",
        ),
        (2, exact_dup_text),
        (3, exact_dup_text.upper()),
        (4, near_dup_text),
        (5, f"{near_dup_text} and more"),
        (6, f"it says {benchmark_text} there"),
        (7, None),
        (8, ""),
        (9, " ".join(random_words(9, 200_000))),
        (10, "repeated"),
        (10, "repeated"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("name", EXPECTED_DROPPED_IDS)
def test_filter_stage_drops_only_expected_documents(spark, data_dir, planted, name):
    docs = documents(spark, planted)
    filtered_df = STAGES[name](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    rows = planted if name == "toxicity" else set(planted)
    expected = [row for row in rows if row[0] not in EXPECTED_DROPPED_IDS[name]]
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(expected)


def test_bpe_stage_encodes_every_row(spark, data_dir, planted):
    encoded_df = STAGES["bpe_encoding"](spark, documents(spark, planted), data_dir)
    actual = collect_sorted_rows(encoded_df.selectExpr("doc_id", "n_tokens > 0"))
    assert actual == sort_rows((doc_id, bool(text)) for doc_id, text in planted)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_produces_empty_output(spark, sample, name):
    assert STAGES[name](spark, documents(spark, []), sample).isEmpty()


def test_retains_doc_id_if_any_row_is_marked_kept(spark, any_route):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
    )
    filtered_df = filter_documents(
        docs, docs.selectExpr("doc_id", "text = 'a' AS kept")
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, "d"),
        (1, "a"),
        (1, "b"),
    ]


def test_each_stage_reads_previous_stage_output(spark, data_dir, tmp_path):
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))

    paths = [
        f"{data_dir}/documents.parquet",
        *(str(tmp_path / name) for name in EXPECTED_DROPPED_IDS),
    ]
    stage_rows = [set(collect_sorted_rows(spark.read.parquet(path))) for path in paths]
    assert all(
        current < previous for previous, current in zip(stage_rows, stage_rows[1:])
    )
    assert len(stage_rows[-1]) > 0.7 * len(stage_rows[0])
    decoded = collect_sorted_rows(
        bpe.decode(encoded_df, resolve_tokenizer_path(bpe.RANK_FILE)), "doc_id", "bytes"
    )
    assert decoded == sorted(
        (doc_id, text.encode()) for doc_id, text, *_ in stage_rows[-1]
    )
