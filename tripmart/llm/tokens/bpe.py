"""Byte-level BPE encoding and decoding using DuckDB queries within each partition.

Texts are split into words within their partition, and words that the task has not cached yet are
exploded into one row per byte. A recursive query joins adjacent tokens with the merge table and
merges each word's leftmost lowest-ranked pair until no mergeable pair remains. Decoding joins
token IDs with the vocabulary and concatenates the pieces in order.
"""

import heapq
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.corpus import read_table, select_texts
from tripmart.llm.tasks import map_slices, share, ensure_min_partitions
from tripmart.llm.tokens.vocabularies import read_ranks, resolve_tokenizer_path
from tripmart.llm.words import (
    Words,
    as_bytes,
    split_at_boundaries,
    expand_ranges,
    lengths_to_offsets,
)

RANK_FILE = "byte_bpe_50k.tiktoken"

# The tokenizer's original pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit for each task's cache of encoded text chunks.
_CACHE_BYTES = 16 << 20

# The recursive query rescans a word on every merge, so longer words are merged with a heap.
_LONG_WORD_BYTES = 256

# Batch size per query, in bytes of text or number of token IDs.
_SLICE_SIZE = 1 << 20

_DECODED_SCHEMA = "doc_id long, ids array<int>, bytes binary"

# Each row is a token at bytes [start, stop) of its word; "before" is the previous token's start.
_MERGE_SQL = """
WITH RECURSIVE tokens(word, before, start, stop, previous, token, done) AS (
    SELECT word, start - 1, start, start + 1, previous, token, false FROM single_bytes
    UNION ALL
    SELECT word,
           if(t.start = pair.stop, pair.start, t.before),
           t.start,
           if(t.start = pair.start, pair.stop, t.stop),
           if(t.start = pair.stop, pair.merged, t.previous),
           if(t.start = pair.start, pair.merged, t.token),
           pair.merged IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, (first >> 32)::int AS merged, ((first >> 16) & 65535)::int AS start,
               (first & 65535)::int AS stop
        FROM (
            SELECT word, min((merged::bigint << 32) + (before << 16) + stop) AS first
            FROM tokens JOIN merges USING (previous, token)
            WHERE NOT done GROUP BY word)
    ) pair USING (word)
    WHERE NOT done AND t.before IS DISTINCT FROM pair.start)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

_DECODE_SQL = """
SELECT sequence, unhex(string_agg(piece, '' ORDER BY position)) AS bytes, count(piece) AS known
FROM ids JOIN pieces USING (token) GROUP BY sequence
"""


def encode(docs: DataFrame, rank_file: Path | str) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text.

    Null and empty texts produce no tokens. Special tokens are treated as ordinary text. Rows are
    encoded independently, so duplicate rows and null document IDs are preserved.
    """
    return _map_with_codec(
        ensure_min_partitions(select_texts(docs)),
        rank_file,
        lambda codec, rows: [rows["doc_id"], codec.encode(rows["text"])],
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, rank_file: Path | str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and decoded ``bytes``.

    A null ``ids`` array is treated as empty. A sequence containing a null or unknown ID decodes to
    null. The output is binary because a partial token sequence may end mid-character.
    """
    return _map_with_codec(
        encoded.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<int>)"),
        rank_file,
        lambda codec, rows: [rows["doc_id"], rows["ids"], codec.decode(rows["ids"])],
        _DECODED_SCHEMA,
    )


def round_trip(docs: DataFrame, rank_file: Path | str) -> DataFrame:
    """Encode and then decode each document, using one Python worker per task instead of two."""

    def encode_and_decode(codec: _BpeCodec, rows: pa.RecordBatch) -> list:
        ids = codec.encode(rows["text"])
        return [rows["doc_id"], ids, codec.decode(ids)]

    return _map_with_codec(
        ensure_min_partitions(select_texts(docs)),
        rank_file,
        encode_and_decode,
        _DECODED_SCHEMA,
    )


def bpe_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its IDs and decoded bytes."""
    decoded = round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(RANK_FILE)
    )
    return decoded.selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(bytes, 256) AS decoded_sha256",
    )


def _map_with_codec(
    rows: DataFrame, rank_file: Path | str, batch_fn: Callable[..., list], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch, using one codec per non-empty partition.

    Each codec has its own in-memory database, which is single-threaded because a task has one core.
    """
    load_ranks = share(rows.sparkSession, read_ranks(rank_file))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is not None:
            with duckdb.connect(config={"threads": 1}) as database:
                codec = _BpeCodec(database, load_ranks())
                yield from (
                    batch_fn(codec, batch) for batch in chain([first_batch], batches)
                )

    return map_slices(
        rows, process_batches, schema, sized_by=rows.columns[-1], size=_SLICE_SIZE
    )


class _BpeCodec:
    """BPE codec that splits texts into chunks and caches the token IDs of each distinct chunk."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int]
    ) -> None:
        self._database, self._ranks = database, ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        database.from_arrow(
            pa.table([*columns], ["previous", "token", "merged"])
        ).create("merges")
        pieces = {
            "token": np.int32([*ranks.values()]),
            "piece": [token.hex() for token in ranks],
        }
        database.from_arrow(pa.table(pieces)).create("pieces")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_at_boundaries(texts, _is_chunk_boundary)
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        indices = pc.index_in(chunks.vocabulary, self._known).fill_null(-1).to_numpy()
        uncached = chunks.vocabulary.filter(indices < 0)
        indices = np.where(
            indices < 0, len(self._known) + np.cumsum(indices < 0) - 1, indices
        )
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_stretches(uncached)]
        )
        return _concat_lists(self._known_ids.take(indices[chunks.codes]), chunks.bounds)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        sequence, position = np.int32(expand_ranges(np.zeros_like(lengths), lengths))
        ids = pa.table(
            {"sequence": sequence, "position": position, "token": sequences.flatten()}
        )
        results = self._database.register("ids", ids).sql(_DECODE_SQL).fetchall()
        decoded = {
            i: value for i, value, num_matched in results if num_matched == lengths[i]
        }
        values = [decoded.get(i) if length else b"" for i, length in enumerate(lengths)]
        return pa.array(values, pa.binary())

    def _encode_stretches(self, chunks: pa.Array) -> pa.ListArray:
        word_lists = pa.array(
            map(self._split, chunks.to_pylist()), pa.list_(pa.string())
        )
        words = Words.of(word_lists.flatten(), word_lists.offsets.to_numpy())
        is_long = pc.binary_length(words.vocabulary).to_numpy() > _LONG_WORD_BYTES
        short_ids = self._contract(as_bytes(words.vocabulary.filter(~is_long)))
        long_ids = map(self._contract_long, as_bytes(words.vocabulary.filter(is_long)))
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        ids = pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)])
        return _concat_lists(ids.take(indices[words.codes]), words.bounds)

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int32)
        word, start = np.int32(expand_ranges(np.zeros_like(lengths), lengths))
        token = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        previous = pa.array(np.roll(token, 1), mask=start == 0)
        rows = pa.table(
            {"word": word, "start": start, "previous": previous, "token": token}
        )
        tokens = (
            self._database.register("single_bytes", rows).sql(_MERGE_SQL).fetchnumpy()
        )
        counts = np.bincount(tokens["word"], minlength=len(words))
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), tokens["token"])

    def _contract_long(self, word: bytes) -> list[int]:
        """Apply the same merge rule as ``_MERGE_SQL`` using a heap, in O(n log n) time."""
        stops = {start: start + 1 for start in range(len(word))}
        starts = {stop: start for start, stop in stops.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(middle: int) -> None:
            if middle in starts and middle in stops:
                rank = self._ranks.get(word[starts[middle] : stops[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, starts[middle], middle, stops[middle]))

        for middle in range(1, len(word)):
            push_pair(middle)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if starts.get(middle) == start and stops.get(middle) == stop:
                del starts[middle], stops[middle]
                starts[stop], stops[start] = start, stop
                push_pair(start)
                push_pair(stop)
        return [self._ranks[word[start:stop]] for start, stop in stops.items()]


def _is_chunk_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag positions between a visible ASCII character and a following space.

    Splitting here is safe because no ``SPLIT_PATTERN`` match spans such a position.
    """
    return (after == ord(" ")) & (before > ord(" ")) & (before < 0x80)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
