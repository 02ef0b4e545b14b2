import hashlib
import random

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from tokenizers.models import Unigram

from tests.llm.support import documents, sort_rows, random_words, table
from tests.support import physical_plan, collect_sorted_rows
from tripmart.llm.tokens import bpe, counts
from tripmart.llm.tokens.vocabularies import (
    read_piece_scores,
    read_ranks,
    resolve_tokenizer_path,
)

FRAGMENTS = [
    *"ab Z09'.,!-\n\t\r\0\x1c\x7f\x85\xa0\u2003\u3000é\u0301ß中😀٣",
    *("  ", "'s", "'ll", "'S", " the", "ing", "aaaa", "<|endoftext|>"),
]


def generate_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(400)
    ]
    long_texts = [
        " ".join(random_words(1, 400_000)),
        "".join(random_words(2, 5_000)),
        "a" * 20_001,
        " " * 999 + "x",
    ]
    boundary_texts = ["a" * length for length in (255, 256, 257)]
    id_edge_cases = [(None, "no id"), (-1, "twice"), (-1, "twice")]
    return [
        *enumerate([None, "", " ", *long_texts, *boundary_texts, *random_texts]),
        *id_edge_cases,
    ]


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(bpe.RANK_FILE)


@pytest.fixture(scope="module")
def library_encode(rank_file):
    vocabulary = {"mergeable_ranks": read_ranks(rank_file), "special_tokens": {}}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, **vocabulary
    ).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, rank_file, library_encode):
    rows = generate_edge_case_rows()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), rank_file), rank_file)
    expected = [
        (n, library_encode(text or ""), (text or "").encode()) for n, text in rows
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)


def test_cache_eviction_does_not_change_token_ids(
    spark, rank_file, library_encode, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 0)
    text = "the same few words " * 120_000
    encoded_df = bpe.encode(
        documents(spark, [(1, text)] * 10).repartition(5), rank_file
    )
    assert collect_sorted_rows(encoded_df.distinct()) == [(1, library_encode(text))]


def test_decodes_edge_case_token_ids(spark, rank_file):
    utf8_lead_byte_id = read_ranks(rank_file)[b"\xc3"]
    sequences = enumerate([None, [], [utf8_lead_byte_id], [0, None], [0, 10**6]])
    decoded_df = bpe.decode(
        table(spark, "doc_id long, ids array<int>", sequences), rank_file
    )
    assert collect_sorted_rows(decoded_df.drop("ids")) == [
        *enumerate([b"", b"", b"\xc3", None, None])
    ]


def test_round_trip_query_hashes_token_ids_and_bytes(spark, sample, library_encode):
    def build_expected_row(row: dict) -> tuple:
        ids = library_encode(row["text"])
        digests = (
            hashlib.sha256(t.encode()) for t in (" ".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests)

    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    assert collect_sorted_rows(bpe.bpe_round_trip_query(spark, sample)) == sorted(
        map(build_expected_row, rows)
    )


def test_token_counts_match_reference_unigram_model(spark):
    scores = read_piece_scores(resolve_tokenizer_path(counts.SENTENCEPIECE_MODEL_FILE))
    special_tokens = [
        (name, 0.0) for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    reference_model = Unigram(
        [*special_tokens, *scores.items()], unk_id=0, byte_fallback=True
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        pre_tokens = regex.findall(r" *[^ \n]+| +|\n", f" {text}" if text else "")
        return (
            doc_id,
            len(pre_tokens),
            sum(len(reference_model.tokenize(word)) for word in pre_tokens),
        )

    rows = generate_edge_case_rows()
    counts_df = counts.count_tokens(documents(spark, rows), scores)
    assert collect_sorted_rows(counts_df) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_trie_scores_a_shared_prefix_once():
    trie = counts.CountingTrie(
        {"a": -1, "b": -1, "c": -1, "ab": -2, "bc": -1.5, "abc": -9}
    )
    assert [trie.count(word) for word in ("abc", "ab", "abé", "abc")] == [2, 1, 3, 2]
    assert len(trie) == 4


def test_trie_resets_at_capacity_without_changing_counts():
    trie = counts.CountingTrie({"a": -1, "b": -1, "ab": -1}, max_nodes=2)
    assert [trie.count(word) for word in ("abab", "aba", "b")] == [2, 2, 1]
    assert len(trie) == 1


def test_well_partitioned_input_is_not_shuffled(spark, rank_file):
    docs = spark.range(64, numPartitions=64).selectExpr(
        "id AS doc_id", "'a text' AS text"
    )
    for result_df in (
        bpe.encode(docs, rank_file),
        counts.count_tokens(docs, {"a": -1}),
    ):
        assert "Exchange" not in physical_plan(result_df)


def test_empty_table(spark, rank_file):
    assert bpe.decode(bpe.encode(documents(spark, []), rank_file), rank_file).isEmpty()
    assert counts.count_tokens(documents(spark, []), {}).isEmpty()
