"""Incremental exact deduplication of a corpus against immutable snapshots.

A snapshot stores the texts added by one batch in hash buckets, with a binary fuse filter over the
digests in each bucket. The distinct digests of a new batch are probed against those filters. Only
texts whose digest matches a filter or is duplicated within the batch are compared. The comparison
is byte by byte, so hash collisions cannot affect the result.

Texts are equal if they are identical after ASCII lowercasing.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit, lower, when
from pyspark.sql.types import StructType

from tripmart.functions.sql import alias_exprs
from tripmart.limits import ConfigurableLimit, get_shuffle_partitions
from tripmart.llm.corpus import filter_documents, read_table, select_texts
from tripmart.llm.dedup.fuse_filter import FuseFilter
from tripmart.llm.tasks import map_slices
from tripmart.llm.words import as_bytes
from tripmart.operators.joins import join_lookup, join_sparse_lookup, prefilter_by_keys
from tripmart.operators.materialize import MaterializedFrame, materialize, measure
from tripmart.session import scratch_folder
from tripmart.sources.buckets import read_buckets, write_buckets
from tripmart.sources.files import Folder

# Target number of texts per snapshot bucket, and of digests that a task probes at a time.
TEXTS_PER_BUCKET = ConfigurableLimit("spark.tripmart.llm.bucketTexts", 250_000)

_TEXTS_SCHEMA = "doc_id long, digest binary, text string"
_FILTERS_SCHEMA = "bucket int, seed int, segment int, cells binary"
_MANIFEST_FILE = "snapshot.json"

# Using "=" would make the text a join key, which stores it twice and doesn't match the bucketing.
_TEXT_MATCH_CONDITION = "text BETWEEN wanted AND wanted"

EQUAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM documents)
WINDOW same AS (PARTITION BY plain)
"""


@dataclass(frozen=True)
class Snapshot:
    """A write-once directory of texts, considered complete once its manifest exists."""

    texts: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def seal(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Write the documents added by a batch as a snapshot in the new directory ``path``."""
        spark = docs.sparkSession
        folder = Folder(spark, path)
        buckets = max(
            get_shuffle_partitions(spark),
            math.ceil(docs.count() / TEXTS_PER_BUCKET.of(spark)),
        )
        write_buckets(_digested(docs), folder / "texts", ["digest"], buckets)
        keys = _build_filter_keys(
            spark.read.schema(_TEXTS_SCHEMA).parquet(folder / "texts"), buckets
        )
        filters = keys.groupBy("bucket").applyInArrow(_build_filter, _FILTERS_SCHEMA)
        filters.write.parquet(folder / "filters")
        folder.write_text(
            _MANIFEST_FILE, json.dumps({"buckets": buckets}), replace=False
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        folder = Folder(spark, path)
        buckets = json.loads(folder.read_text(_MANIFEST_FILE))["buckets"]
        schema = StructType.fromDDL(_TEXTS_SCHEMA)
        texts = read_buckets(spark, folder / "texts", schema, ["digest"], buckets)
        return cls(
            texts,
            spark.read.schema(_FILTERS_SCHEMA).parquet(folder / "filters"),
            buckets,
        )

    def screen(self, digests: MaterializedFrame) -> DataFrame:
        """Filter distinct digests to those the snapshot may contain, without reading its texts.

        If the batch is much larger than the snapshot, each filter is replicated across tasks.
        """
        capacity = self.buckets * TEXTS_PER_BUCKET.of(self.filters.sparkSession)
        num_replicas = digests.count // capacity + 1
        keys = _build_filter_keys(digests.rows, self.buckets)
        keys = keys.select("*", *alias_exprs(copy=f"int(pmod(key, {num_replicas}))"))
        filters = self.filters.select(
            "*", *alias_exprs(copy=f"explode(sequence(0, {num_replicas - 1}))")
        )
        cogrouped = keys.groupBy("bucket", "copy").cogroup(
            filters.groupBy("bucket", "copy")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest binary")

    def look_up(self, texts: DataFrame) -> DataFrame:
        """Return stored rows matching any of the distinct ``texts``, without shuffling the buckets."""
        lookup_texts = texts.select(*alias_exprs(wanted_digest="digest", wanted="text"))
        join_condition = expr(f"digest = wanted_digest AND {_TEXT_MATCH_CONDITION}")
        candidates = prefilter_by_keys(self.texts, texts, ["digest"])
        return candidates.join(lookup_texts.hint("merge"), join_condition, "left_semi")


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return ``doc_id``, SHA-256 ``digest``, ``keep_id`` and ``stored`` for each row of a batch.

    If a snapshot already contains the text, ``keep_id`` is its id there and ``stored`` is true.
    Otherwise ``keep_id`` is the largest id with that text in the batch.
    """
    rows = _digested(batch)
    digests = measure(rows.groupBy("digest").count())
    candidate_dfs = [
        digests.rows.filter("count > 1").selectExpr("digest", "int(NULL) AS snapshot")
    ]
    for index, snapshot in enumerate(snapshots):
        candidate_dfs.append(snapshot.screen(digests).select("digest", lit(index)))
    candidate_digests = (
        _union(candidate_dfs)
        .groupBy("digest")
        .agg(*alias_exprs(positive_in="collect_list(snapshot)"))
    )
    flagged = materialize(
        join_sparse_lookup(rows, candidate_digests, ["digest"], "left").selectExpr(
            "doc_id",
            "digest",
            "positive_in",
            "if(positive_in IS NULL, NULL, text) AS text",
        )
    )

    candidates = flagged.filter("text IS NOT NULL")
    keep_ids = _resolve_keep_ids(candidates, snapshots).withColumnRenamed(
        "text", "wanted"
    )
    resolved = join_lookup(candidates, keep_ids, ["digest"]).filter(
        _TEXT_MATCH_CONDITION
    )
    unique = flagged.filter("text IS NULL").selectExpr(
        "doc_id", "digest", "doc_id", "false"
    )
    return resolved.select("doc_id", "digest", "keep_id", "stored").union(unique)


def deduplicate(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Group duplicate texts and mark the row with the largest ``doc_id`` in each group as kept.

    The table is processed in ``batches`` id ranges, in descending order, and each is deduplicated
    against the snapshots of the previous ones. The number of batches doesn't affect the result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row. Null
    and empty texts form one group. Identical rows get the same result and each counts towards the
    group size. A null id sorts below all other ids.
    """
    docs = select_texts(docs)
    folder = scratch_folder(docs.sparkSession, "snapshots")
    boundaries = docs.approxQuantile(
        "doc_id", [n / batches for n in range(1, batches + 1)], 0.01
    )[:-1]
    batch_index = sum(
        (when(col("doc_id") > boundary, 0).otherwise(1) for boundary in boundaries),
        lit(0),
    )

    snapshots, batch_results = [], []
    for index in range(len(boundaries) + 1):
        batch = docs.filter(batch_index == index)
        kept_exprs = alias_exprs(kept="NOT stored AND doc_id <=> keep_id")
        batch_results.append(
            materialize(deduplicate_batch(batch, snapshots).select("*", *kept_exprs))
        )
        if index < len(boundaries):
            snapshots.append(
                Snapshot.seal(
                    filter_documents(batch, batch_results[-1]), f"{folder}/{index}"
                )
            )

    results = _union(batch_results)
    group_sizes = results.groupBy("digest", "keep_id").count().filter("count > 1")
    return join_lookup(results, group_sizes, ["digest", "keep_id"], "left").selectExpr(
        "doc_id", "keep_id", "coalesce(count, 1) AS group_size", "kept", "digest"
    )


def exact_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and duplicate group size for each document."""
    results = deduplicate(read_table(spark, data_dir, "documents"))
    return results.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _resolve_keep_ids(
    candidates: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the id to keep for each distinct text, aggregating duplicates before the shuffle."""
    distinct_texts = candidates.groupBy("digest", "text").agg(
        *alias_exprs(doc_id="max(doc_id)", positive_in="first(positive_in)")
    )
    match_dfs = [
        distinct_texts.selectExpr("doc_id", "digest", "text", "false AS stored")
    ]
    for index, snapshot in enumerate(snapshots):
        positives = distinct_texts.filter(array_contains("positive_in", index))
        match_dfs.append(
            snapshot.look_up(positives).selectExpr("doc_id", "digest", "text", "true")
        )
    agg_exprs = alias_exprs(claim="max(struct(stored, doc_id AS keep_id))")
    return (
        _union(match_dfs)
        .groupBy("digest", "text")
        .agg(*agg_exprs)
        .select("digest", "text", "claim.*")
    )


def _digested(docs: DataFrame) -> DataFrame:
    def compute_digests(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in slices:
            texts = pc.ascii_lower(rows["text"])
            digests = [hashlib.sha256(text).digest() for text in as_bytes(texts)]
            yield [rows["doc_id"], digests, texts]

    return map_slices(select_texts(docs), compute_digests, _TEXTS_SCHEMA)


def _build_filter_keys(rows: DataFrame, buckets: int) -> DataFrame:
    key_exprs = alias_exprs(
        key="xxhash64(digest)", bucket=f"pmod(hash(digest), {buckets})"
    )
    return rows.select("digest", *key_exprs)


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy())
    return pa.table(
        {
            "bucket": keys["bucket"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment": pa.array([fuse_filter.segment], pa.int32()),
            "cells": [fuse_filter.cells.tobytes()],
        }
    )


def _probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    match_mask = np.zeros(keys.num_rows, bool)
    for filter_row in filters.to_pylist():
        cells = np.frombuffer(filter_row["cells"], np.uint8)
        fuse_filter = FuseFilter(filter_row["seed"], filter_row["segment"], cells)
        match_mask |= fuse_filter.may_contain(keys["key"].to_numpy())
    return keys.select(["digest"]).filter(match_mask)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
