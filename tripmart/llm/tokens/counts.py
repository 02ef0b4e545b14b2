"""Token counting under a unigram model, using Viterbi segmentation memoized in a trie.

Each text is split into pre-tokens: newlines, and words with their leading spaces. As in
SentencePiece, a space is prepended to the text, and out-of-vocabulary characters fall back to one
token per byte. The best segmentation of a prefix doesn't depend on what follows, so each task
inserts its distinct pre-tokens into a trie and scores every node once.
"""

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.llm.corpus import read_table, select_texts
from tripmart.llm.tasks import map_slices, share, ensure_min_partitions
from tripmart.llm.tokens.vocabularies import read_piece_scores, resolve_tokenizer_path
from tripmart.llm.words import split_at_boundaries

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# The trie is reset once it exceeds this many nodes. Resetting costs time but doesn't affect counts.
_TRIE_NODES = 750_000

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21


class CountingTrie:
    """Trie that stores the score and token count of each prefix's most probable segmentation."""

    def __init__(
        self, scores: Mapping[str, float], max_nodes: int = _TRIE_NODES
    ) -> None:
        # Index every suffix of every piece so the backward search can stop at the first miss.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **scores}
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def count(self, pre_token: str) -> int:
        """Insert a pre-token and return the token count stored at its last node."""
        if len(self._children) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._extend(pre_token, path)
            path.append(node)
        return self._counts[node]

    def _extend(self, pre_token: str, path: list[int]) -> int:
        """Add the node after ``path`` and return its index. Ties favour the longest final piece."""
        end = len(path)
        forward = self._forward
        suffix_scores = self._endings
        best_node = path[-1]
        best_score = forward[path[-1]] + self._unknown
        is_unknown = True
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            score += forward[path[start]]
            if score >= best_score:
                best_node = path[start]
                best_score = score
                is_unknown = False
        forward.append(best_score)
        num_tokens = len(pre_token[end - 1].encode()) if is_unknown else 1
        self._counts.append(self._counts[best_node] + num_tokens)
        return len(forward) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._forward, self._counts = array("d", [0.0]), array("i", [0])


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pre_tokens`` and ``n_tokens``. Counting needs no shuffle.

    ``scores`` maps each piece to its log probability. Null and empty texts have zero counts. Rows
    are counted independently, so duplicate rows and null document IDs are preserved.
    """
    load_trie = share(docs.sparkSession, CountingTrie(scores))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        trie = load_trie()
        for batch in batches:
            pre_tokens = split_at_boundaries(batch["text"], _is_pre_token_boundary)
            counts = np.fromiter(
                map(trie.count, pre_tokens.vocabulary.to_pylist()), np.int64
            )
            yield [
                batch["doc_id"],
                np.diff(pre_tokens.bounds),
                pre_tokens.totals(counts),
            ]

    texts = select_texts(docs).select(
        "doc_id", *alias_exprs(text="if(text = '', '', ' ' || text)")
    )
    return map_slices(
        ensure_min_partitions(texts),
        process_batches,
        "doc_id long, n_pre_tokens long, n_tokens long",
    )


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece vocabulary."""
    scores = read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), scores)


def _is_pre_token_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    space, newline = b" \n"
    return (
        (after == space) & (before != space) | (after == newline) | (before == newline)
    )
