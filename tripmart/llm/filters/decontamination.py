"""Benchmark contamination detection using BM25 retrieval and n-gram overlap verification.

Benchmark items are indexed by word bigrams, ignoring case and punctuation. Each training document
is split into overlapping passages, long enough that any item fits entirely within one, and each
passage is used as a query. Retrieved items are then verified by measuring the passage's n-gram
overlap with the question and with the answer.

The index is broadcast, so documents are never shuffled. A benchmark too large for one broadcast
is indexed in shards, and the documents are scanned once per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.limits import ConfigurableLimit
from tripmart.llm.corpus import read_table, select_texts
from tripmart.llm.filters.bm25 import Bm25Index
from tripmart.llm.tasks import map_slices, share, ensure_min_partitions
from tripmart.llm.words import (
    split_normalized_words,
    hash_ngrams,
    lengths_to_offsets,
    sorted_distinct,
)
from tripmart.operators.joins import shuffle_join
from tripmart.operators.materialize import measure

# Target size of the benchmark text in each index shard.
SHARD_BYTES = ConfigurableLimit("spark.tripmart.llm.benchmarkShardBytes", 8 << 20)

_LEAKS_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine whether a passage leaks a benchmark item."""

    # Minimum fraction of an item's BM25 weight that a passage must match to trigger verification.
    retrieval_score: float = 0.25
    # N-gram size: an item's word overlaps if it is part of an n-gram also found in the passage.
    run_words: int = 4
    # An item is leaked if either its overall overlap or its question overlap meets the threshold.
    item_overlap: float = 0.5
    question_overlap: float = 0.8
    # Minimum overlapping words, to rule out chance matches. Shorter items are never detected.
    least_words: int = 8


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per passage and leaked item, with the score and the question and answer overlaps.

    ``items`` has ``item_id`` and either ``text`` or both ``question`` and ``answer``. Plain text is
    treated as a completion task whose last third is the answer. A null or empty part has a null
    overlap. Items are deduplicated, and those with a null id are still matched.
    """
    spark = docs.sparkSession
    is_plain_text = "text" in items.columns
    question, answer = ("text", "''") if is_plain_text else ("question", "answer")
    qa_exprs = alias_exprs(
        question=f"coalesce({question}, '')", answer=f"coalesce({answer}, '')"
    )
    distinct_items = measure(
        items.select(
            *alias_exprs(item_id="CAST(item_id AS long)"), *qa_exprs
        ).distinct()
    )
    num_shards = max(math.ceil(distinct_items.size / SHARD_BYTES.of(spark)), 1)
    texts = ensure_min_partitions(select_texts(docs))

    def find_shard_leaks(shard: int) -> DataFrame:
        rows = distinct_items.rows.filter(
            f"pmod(xxhash64(item_id, question), {num_shards}) = {shard}"
        )
        get_benchmark = share(
            spark,
            _BenchmarkShard(rows.toArrow().sort_by("question"), is_plain_text, rules),
        )

        def search_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
            leaks_per_slice = map(list, map(get_benchmark().leaks, slices))
            return (list(zip(*leaks)) for leaks in leaks_per_slice if leaks)

        return map_slices(texts, search_slices, _LEAKS_SCHEMA)

    return reduce(DataFrame.union, map(find_shard_leaks, range(num_shards)))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return a ``contaminated`` flag and the leaked ``item_ids`` for every row.

    ``score`` and the overlaps are maxima over the row's leaks, and null for a clean row. Null and
    empty texts are clean, as are all rows if there are no items. Rows with the same id get the
    same result; rows with a null id can't be joined to their leaks and are reported as clean.
    """
    metrics = ("score", "question_overlap", "answer_overlap")
    leaks_by_doc = (
        find_leaks(docs, items, rules)
        .groupBy("doc_id")
        .agg(
            *alias_exprs(item_ids="sort_array(collect_set(item_id))"),
            *alias_exprs(**{metric: f"max({metric})" for metric in metrics}),
        )
    )
    flag_exprs = alias_exprs(
        contaminated="score IS NOT NULL", item_ids="coalesce(item_ids, array())"
    )
    joined = shuffle_join(
        select_texts(docs).select("doc_id"), leaks_by_doc, ["doc_id"], "left"
    )
    return joined.select("doc_id", *flag_exprs, *metrics)


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


class _BenchmarkShard:
    """Word hashes and BM25 index for one shard of benchmark items."""

    def __init__(self, rows: pa.Table, is_plain_text: bool, rules: LeakRules) -> None:
        self._rules = rules
        self._ids = []
        self._question_lengths = []
        items = []
        qa_hashes = (
            _hash_words(rows[name].combine_chunks()) for name in ("question", "answer")
        )
        for item_id, question, answer in zip(rows["item_id"].to_pylist(), *qa_hashes):
            if len(question) + len(answer) >= max(rules.least_words, 2):
                self._ids.append(item_id)
                self._question_lengths.append(
                    len(question) - (len(question) // 3 if is_plain_text else 0)
                )
                items.append(np.concatenate([question, answer]))
        if items:
            self._words = np.concatenate(items)
            self._bounds = lengths_to_offsets(list(map(len, items)))
            self._stride = max(map(len, items))
            self._index = Bm25Index([hash_ngrams(words, 2) for words in items])

    def leaks(self, docs: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the leaks found in passages of ``2 * stride`` words, starting every ``stride`` words."""
        if not self._ids:
            return
        words = split_normalized_words(docs["text"])
        stride = self._stride
        hashes, bounds = words.hashes(), words.bounds
        positions, terms = self._index.look_up(hash_ngrams(hashes, 2))
        doc_idx = np.searchsorted(bounds, positions, "right") - 1
        passage_offsets = lengths_to_offsets(np.diff(bounds) // stride + 1)
        passage_idx = passage_offsets[doc_idx] + (positions - bounds[doc_idx]) // stride
        passages = np.stack(
            [passage_idx, np.maximum(passage_idx - 1, passage_offsets[doc_idx])]
        )
        pairs = sorted_distinct((passages * len(self._index.terms) + terms).ravel())
        queries, terms = np.divmod(pairs, len(self._index.terms))

        for passage, item, score in self._index.search(
            queries, terms, self._rules.retrieval_score
        ):
            row = np.searchsorted(passage_offsets, passage, "right") - 1
            start = bounds[row] + (passage - passage_offsets[row]) * stride
            overlaps = self._verify(
                item, hashes[start : min(start + 2 * stride, bounds[row + 1])]
            )
            if overlaps:
                yield docs["doc_id"][row].as_py(), self._ids[item], round(
                    score, 6
                ), *overlaps

    def _verify(self, item: int, passage: np.ndarray) -> list[float | None] | None:
        """Return the question and answer overlaps if the item is leaked, otherwise ``None``."""
        rules = self._rules
        words = self._words[self._bounds[item] : self._bounds[item + 1]]
        parts = np.split(words, [self._question_lengths[item]])
        overlap_mask = np.concatenate(
            [_ngram_overlap_mask(part, passage, rules.run_words) for part in parts]
        )
        overlap_mask |= _ngram_overlap_mask(words, passage, rules.run_words)
        overlaps = [
            float(part.mean()) if len(part) else None
            for part in np.split(overlap_mask, [len(parts[0])])
        ]
        is_leak = (
            overlap_mask.mean() >= rules.item_overlap
            or (overlaps[0] or 0) >= rules.question_overlap
        )
        return overlaps if is_leak and overlap_mask.sum() >= rules.least_words else None


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = split_normalized_words(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _ngram_overlap_mask(words: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the words in n-grams shared with the passage, capping ``n`` at ``len(words)``."""
    if not len(words):
        return np.zeros(0, bool)
    n = min(n, len(words))
    passage_ngrams = set(hash_ngrams(passage, n).tolist())
    is_shared = [ngram in passage_ngrams for ngram in hash_ngrams(words, n).tolist()]
    return np.convolve(is_shared, np.ones(n)) > 0
