"""Partition a corpus into reference shards so that each passage is matched against only one.

Streaming every document through every shard would be quadratic in the corpus size. Instead, each
window of words gets a fingerprint (``mark``), the minimum hash of its n-grams (winnowing:
Schleimer et al., 2003). Equal windows have equal fingerprints, and adjacent windows usually do. A
window whose fingerprint occurs in no other document cannot be a duplicate. Every other window is
routed to the shard of its ``owner``, the first document with that fingerprint. Adjacent windows
routed to the same shard are merged into one passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.functions.sql import alias_exprs
from tripmart.limits import ConfigurableLimit
from tripmart.llm.tasks import map_slices, ensure_min_partitions
from tripmart.llm.words import (
    as_bytes,
    expand_ranges,
    hash_ngrams,
    reduce_sliding_windows,
    split_words,
)
from tripmart.operators.joins import join_lookup, join_sparse_lookup, shuffle_join
from tripmart.operators.materialize import materialize, measure, materialize_to_parquet
from tripmart.session import ensure_checkpoint_dir
from tripmart.sources.files import Folder

# Bytes of text per automaton. The automaton uses about 50 times as much memory as its text.
SHARD_BYTES = ConfigurableLimit("spark.tripmart.llm.referenceShardBytes", 1 << 20)

# A long document owns one shard per section of ``SHARD_BYTES / _SHARD_BYTES_PER_WORD`` words.
_SHARD_BYTES_PER_WORD = 64

_FINGERPRINTS_SCHEMA = "mark long, doc_id long, start int, count int"
_PASSAGES_SCHEMA = (
    "shard long, owner long, doc_id long, version long, start int, text string"
)


def shard_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return passages that may share a window with another document, each with its ``shard``.

    A passage is the ``text`` starting at word ``start`` of the row identified by ``doc_id`` and
    the text hash ``version``. If one of its windows occurs under a smaller id, the same shard has
    a passage with a smaller id that contains the window and is flagged as ``reference``.

    A shard that exceeds ``SHARD_BYTES``, e.g. due to licence boilerplate, is resharded using
    full-window hashes as fingerprints. Every window in a resulting shard occurs in one section of
    its owner, so that section is the only reference, however many passages are matched against it.
    """
    full_texts = ensure_min_partitions(texts).selectExpr("doc_id", "0 AS start", "text")
    passages = _find_shared_passages(
        texts, full_texts, window_size, run=(window_size + 1) // 2
    )
    shard_sizes = passages.groupBy("shard").agg(
        *alias_exprs(bytes="sum(octet_length(text))")
    )
    oversized_shards = measure(
        shard_sizes.filter(f"bytes > {SHARD_BYTES.of(texts.sparkSession)}")
    )
    flagged = join_lookup(passages, oversized_shards, ["shard"], "left")
    within_limit = (
        flagged.filter("bytes IS NULL")
        .drop("bytes")
        .selectExpr("*", "true AS reference")
    )
    if not oversized_shards.count:
        return within_limit
    resharded = _find_shared_passages(
        texts, flagged.filter("bytes IS NOT NULL"), window_size, run=window_size
    )
    return within_limit.unionByName(
        resharded.selectExpr("*", f"{_section_shard_expr(texts)} = shard AS reference")
    )


def _find_shared_passages(
    texts: DataFrame, passages: DataFrame, window_size: int, run: int
) -> DataFrame:
    """Find shared passages, staging fingerprints in temporary Parquet files as they are read twice."""
    spark = texts.sparkSession
    folder = Folder(spark, ensure_checkpoint_dir(spark))
    with folder.workspace() as temp_dir:
        _compute_fingerprints(passages, window_size, run).write.parquet(
            path := folder / f"{temp_dir}/marks"
        )
        return materialize_to_parquet(
            _extract_passages(
                texts,
                spark.read.schema(_FINGERPRINTS_SCHEMA).parquet(path),
                window_size,
            )
        )


def _words_per_section(df: DataFrame) -> int:
    return max(SHARD_BYTES.of(df.sparkSession) // _SHARD_BYTES_PER_WORD, 16)


def _section_shard_expr(df: DataFrame) -> str:
    """Return a SQL expression for the shard id of the section in which a row starts."""
    return f"xxhash64(doc_id, start DIV {_words_per_section(df)})"


def _compute_fingerprints(passages: DataFrame, window_size: int, run: int) -> DataFrame:
    """Return one row per ``count`` consecutive windows from word ``start`` sharing a fingerprint."""
    section_size = _words_per_section(passages)

    def fingerprint_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices:
            words = split_words(batch["text"])
            min_hashes = reduce_sliding_windows(
                hash_ngrams(words.hashes(), run), window_size - run + 1, np.minimum
            )
            window_counts = np.maximum(np.diff(words.bounds) - window_size + 1, 0)
            row_indices, offsets = expand_ranges(
                np.zeros_like(window_counts), window_counts
            )
            fingerprints = min_hashes[words.bounds[row_indices] + offsets].view(
                np.int64
            )
            starts = batch["start"].to_numpy()[row_indices] + offsets
            is_first = (
                (offsets == 0)
                | (starts % section_size == 0)
                | (fingerprints != np.roll(fingerprints, 1))
            )
            boundaries = np.flatnonzero(is_first)
            counts = np.diff(boundaries, append=len(fingerprints))
            yield [
                fingerprints[boundaries],
                batch["doc_id"].take(row_indices[boundaries]),
                starts[boundaries],
                counts,
            ]

    return map_slices(
        passages.select("doc_id", "start", "text"),
        fingerprint_slices,
        _FINGERPRINTS_SCHEMA,
    )


def _extract_passages(
    texts: DataFrame, fingerprints: DataFrame, window_size: int
) -> DataFrame:
    """Extract passages with shared fingerprints. AQE handles join skew from frequent fingerprints."""
    shard_expr = _section_shard_expr(fingerprints)
    owners = fingerprints.groupBy("mark").agg(
        *alias_exprs(
            shard=f"min_by({shard_expr}, doc_id)",
            owner="min(doc_id)",
            last="max(doc_id)",
        )
    )
    shared_fingerprints = materialize(owners.filter("owner < last").drop("last"))
    window_spec = "PARTITION BY doc_id ORDER BY shard, start"
    is_contiguous = f"lag(shard) OVER ({window_spec}) = shard AND lag(stop) OVER ({window_spec}) = start"
    spans_by_doc = (
        shuffle_join(fingerprints, shared_fingerprints, ["mark"], "inner")
        .selectExpr("doc_id", "shard", "owner", "start", "start + count AS stop")
        .selectExpr("*", f"if({is_contiguous}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS passage")
        .groupBy(
            "doc_id", "shard", "owner", "passage", *alias_exprs(section=shard_expr)
        )
        .agg(*alias_exprs(start="min(start)", stop=f"max(stop) + {window_size - 1}"))
        .groupBy("doc_id")
        .agg(*alias_exprs(cuts="collect_list(struct(shard, owner, start, stop))"))
    )
    joined = join_sparse_lookup(texts, spans_by_doc, ["doc_id"]).select(
        "*", *alias_exprs(version="xxhash64(text)")
    )
    return map_slices(joined, _extract_passage_batches, _PASSAGES_SCHEMA)


def _extract_passage_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slices:
        passages = []
        for row, text in zip(
            batch.drop_columns("text").to_pylist(), as_bytes(batch["text"])
        ):
            words = text.split()
            for shard, owner, start, stop in map(dict.values, row["cuts"]):
                passage = b" ".join(words[start:stop])
                passages.append(
                    (shard, owner, row["doc_id"], row["version"], start, passage)
                )
        yield list(zip(*passages))
