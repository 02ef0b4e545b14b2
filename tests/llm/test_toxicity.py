import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, random_words, table
from tests.support import collect_sorted_rows, sample_dir
from tripmart.llm.filters.dictionaries import DictionaryPair
from tripmart.llm.filters.toxicity import (
    ToxicityModel,
    score,
    toxicity_query,
    train,
    train_on_folder,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for toxic words.
INSULTS = ["zrxqwv", "yuvwxzt", "qqzzyrs"]


def text(seed: int, is_toxic: bool, length: int = 120) -> str:
    words = random_words(seed, length)
    rng = random.Random(seed)
    for index in rng.sample(range(length), length // 40 * is_toxic):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    docs = [(n, text(n, n % 5 == 0)) for n in range(150)] + [
        (150, None),
        (None, "no id"),
    ]
    labels = [(n, int(n % 5 == 0 and n < 150)) for n in range(160)] + [
        (1, None),
        (None, 1),
        (5, 1),
    ]
    return documents(spark, docs + docs[:3]), table(spark, LABELS_SCHEMA, labels)


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    scored = toxicity_query(spark, data_dir).toPandas()
    held_out = scored[scored.held_out].merge(labels)

    assert len(scored) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.8
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet")
    flipped = [
        {
            **row,
            "toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0),
        }
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert train_on_folder(spark, str(tmp_path)) == train_on_folder(spark, sample)


def test_scores_edge_case_documents(spark, examples):
    toxic_ending = f"{text(1000, False, 100_000)} {text(1001, True, 300_000)}"
    rows = [(1, None), (2, ""), (3, text(200, False)), (4, text(201, True).upper())]
    rows += [(5, toxic_ending), (None, text(202, True)), rows[2]]

    scores = score(documents(spark, rows), train(*examples))

    assert collect_sorted_rows(scores.selectExpr("doc_id", "score >= 0.5")) == [
        (None, True),
        *((doc_id, False) for doc_id in (1, 2, 3, 3)),
        (4, True),
        (5, True),
    ]


def test_short_toxic_passage_raises_long_document_score(spark, examples):
    clean_text = text(1000, False, 100_000)
    docs = documents(
        spark, enumerate([clean_text, f"{clean_text} {text(1001, True, 300)}"])
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        score(docs, train(*examples))
    )
    assert toxic_score > 5 * clean_score


def test_near_duplicates_do_not_bias_toxic_dictionary(spark, examples):
    docs, labels = examples
    duplicate_ids = range(1000, 1100)
    duplicates = documents(
        spark, [(n, f"{text(1000, True)} copy {n}") for n in duplicate_ids]
    )
    model = train(
        docs.union(duplicates),
        labels.union(table(spark, LABELS_SCHEMA, [(n, 1) for n in duplicate_ids])),
    )
    assert not any(
        f" {word} ".encode() in model.dictionaries.toxic
        for word in random_words(1000, 120)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    def fake_fit(texts, is_toxic, sample_weights) -> ToxicityModel:
        sample_stats = (len(texts), int(is_toxic.sum()), sample_weights.sum())
        return ToxicityModel(
            DictionaryPair("".join(texts.to_pylist()).encode()), sample_stats
        )

    docs, labels = examples
    monkeypatch.setattr(ToxicityModel, "fit", fake_fit)

    model = train(docs, labels, sample_texts=10)

    assert model.weights == pytest.approx((20, 10, 151))
    assert train(docs.repartition(7), labels, sample_texts=10) == model
    assert (
        9000 < len(train(docs, labels, sample_bytes=9000).dictionaries.toxic) <= 18_000
    )


@pytest.mark.parametrize("labelled", ["false", "toxic = 0", "toxic = 1"])
def test_scores_are_zero_when_a_class_is_missing(examples, labelled):
    docs, labels = examples
    assert set(
        collect_sorted_rows(score(docs, train(docs, labels.where(labelled))), "score")
    ) == {(0,)}


def test_trains_with_one_example_per_class(spark):
    docs = documents(spark, [(1, ""), (2, "!")])
    scores = score(docs, train(docs, table(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])))
    assert collect_sorted_rows(scores) == [
        (1, pytest.approx(0.5)),
        (2, pytest.approx(0.5)),
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert score(docs, train(docs, table(spark, LABELS_SCHEMA, [(1, 1)]))).isEmpty()
