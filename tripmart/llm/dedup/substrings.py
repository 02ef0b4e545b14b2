"""Cross-document exact substring deduplication using suffix automata.

The corpus is matched against itself. It is split into shards (see ``shards``), a suffix automaton
is built per shard, and candidate passages probe it to compute their matching statistics.
The most heavily probed automata are broadcast, up to a fixed size limit, to avoid shuffling their
probe passages. Each remaining shard is sent only to the tasks that probe it.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs, null_safe_isin
from tripmart.llm.corpus import read_table, select_texts
from tripmart.llm.dedup.shards import SHARD_BYTES, shard_passages
from tripmart.llm.dedup.suffix_automaton import SuffixAutomaton
from tripmart.llm.tasks import map_groups, map_slices, share
from tripmart.llm.words import as_bytes
from tripmart.operators.joins import join_lookup, join_sparse_lookup
from tripmart.operators.materialize import MaterializedFrame, measure

_MAX_BROADCAST_SHARDS = 1000

# A shard gets one extra replica per this many multiples of ``SHARD_BYTES`` of probe text.
_PROBE_SIZE_RATIO = 16

_SPANS_SCHEMA = "doc_id long, version long, start int, stop int"

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS run
    FROM split),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Text is tokenized on ASCII whitespace. Words are compared exactly, and always against the
    original input rather than the deduplicated output. Repeats within a document are kept.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    ranges and the remaining ``text``, joined by single spaces. Null and empty texts have no words.
    Rows with the same id are never deduplicated against each other. Rows with a null id are
    excluded from matching: they lose no words and cause no removals in other rows.
    """
    if window < 1:
        raise ValueError("the window must be positive")
    texts = select_texts(docs)
    spans = _find_duplicate_spans(
        shard_passages(texts.filter("doc_id IS NOT NULL"), window), window
    )
    spans_by_version = spans.groupBy("doc_id", "version").agg(
        *alias_exprs(spans="sort_array(collect_set(struct(start, stop)))")
    )
    versioned_texts = texts.select("*", *alias_exprs(version="xxhash64(text)"))
    return map_slices(
        join_sparse_lookup(
            versioned_texts, spans_by_version, ["doc_id", "version"], "left"
        ),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, "
        "text string",
    )


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with a 50-word window and return each document's word counts and output hash."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def _find_duplicate_spans(passages: DataFrame, window: int) -> DataFrame:
    shard_stats = measure(
        passages.groupBy("shard").agg(
            *alias_exprs(
                reference_bytes="sum(if(reference, octet_length(text), 0))",
                read_bytes="sum(if(doc_id > owner, octet_length(text), 0))",
                last_reader="max(doc_id)",
            )
        )
    )
    with_stats = join_lookup(passages, shard_stats, ["shard"])
    references = with_stats.filter("reference AND doc_id < last_reader")
    probes = with_stats.filter("doc_id > owner")
    is_hot = null_safe_isin("shard", _select_hot_shards(shard_stats))
    hot_spans = _probe_broadcast(
        references.filter(is_hot), probes.filter(is_hot), window
    )
    is_cold = f"NOT {is_hot}"
    return hot_spans.union(
        _probe_copartitioned(references.filter(is_cold), probes.filter(is_cold), window)
    )


def _select_hot_shards(shard_stats: MaterializedFrame) -> list[int]:
    """Return the top shards by probe-to-reference ratio, up to ``SHARD_BYTES`` of reference in total."""
    max_bytes = SHARD_BYTES.of(shard_stats.rows.sparkSession)
    eligible = shard_stats.rows.filter(f"reference_bytes BETWEEN 1 AND {max_bytes}")
    ranked = eligible.orderBy(-eligible.read_bytes / eligible.reference_bytes, "shard")
    top_shards = ranked.limit(_MAX_BROADCAST_SHARDS).collect()
    cumulative_bytes = accumulate(row.reference_bytes for row in top_shards)
    return [
        row.shard
        for row, total in zip(top_shards, cumulative_bytes)
        if total <= max_bytes
    ]


def _probe_broadcast(
    references: DataFrame, probes: DataFrame, window: int
) -> DataFrame:
    automata_by_shard: dict[int, SuffixAutomaton] = defaultdict(SuffixAutomaton)
    for doc_id, shard, text in sorted(
        references.select("doc_id", "shard", "text").collect()
    ):
        automata_by_shard[shard].add(text.encode().split(), doc_id)
    get_automata = share(probes.sparkSession, automata_by_shard)

    def probe_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        automata = None
        for batch in slices:
            automata = automata or get_automata()
            passages = batch.to_pylist()
            if spans := [
                s
                for p in passages
                for s in _probe_passage(automata[p["shard"]], p, window)
            ]:
                yield list(zip(*spans))

    probe_rows = probes.select("shard", "doc_id", "version", "start", "text")
    return map_slices(probe_rows, probe_slices, _SPANS_SCHEMA)


def _probe_copartitioned(
    references: DataFrame, probes: DataFrame, window: int
) -> DataFrame:
    """Co-partition references and probes by shard, salting heavily probed shards across tasks."""
    max_salt = (
        f"read_bytes DIV {_PROBE_SIZE_RATIO * SHARD_BYTES.of(probes.sparkSession)}"
    )
    columns = ("shard", "doc_id", "version", "start", "text")
    reference_exprs = alias_exprs(
        copy=f"explode(sequence(0, {max_salt}))", reads="false"
    )
    probe_exprs = alias_exprs(
        copy=f"pmod(xxhash64(doc_id), {max_salt} + 1)", reads="true"
    )

    def build_and_probe(passages: Iterable[dict]) -> Iterator[tuple]:
        automaton = SuffixAutomaton()
        for passage in passages:
            if passage["reads"]:
                yield from _probe_passage(automaton, passage, window)
            else:
                automaton.add(passage["text"].encode().split(), passage["doc_id"])

    salted = references.select(*columns, *reference_exprs).union(
        probes.select(*columns, *probe_exprs)
    )
    return map_groups(
        salted, ["shard", "copy"], ["reads", "doc_id"], build_and_probe, _SPANS_SCHEMA
    )


def _probe_passage(
    automaton: SuffixAutomaton, passage: dict, window: int
) -> Iterator[tuple]:
    doc_id = passage["doc_id"]
    offset = passage["start"]
    for start, stop in automaton.repeated_spans(
        passage["text"].encode().split(), doc_id, window
    ):
        yield doc_id, passage["version"], offset + start, offset + stop


def _remove_spans(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slices:
        results = map(
            _remove_spans_from_text, as_bytes(batch["text"]), batch["spans"].to_pylist()
        )
        yield [batch["doc_id"], *zip(*results)]


def _remove_spans_from_text(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[dict], bytes]:
    words = text.split()
    kept_words = []
    removed_spans = []
    cursor = 0
    for span in spans or ():
        if not removed_spans or span["start"] > cursor:
            kept_words += words[cursor : span["start"]]
            removed_spans.append(span)
        cursor = removed_spans[-1]["stop"] = max(cursor, span["stop"])
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        removed_spans,
        b" ".join(kept_words),
    )
