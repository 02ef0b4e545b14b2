"""A pair of zstandard dictionaries that compress toxic and non-toxic text differently.

zstandard's built-in trainer fills a dictionary with a class's most frequent strings. These are the
same for both classes, since toxic text differs from non-toxic text in only a few words. This module
instead uses greedy set cover to select the strings that discriminate between the classes.
"""

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tripmart.llm.words import Words

# Smoothing term added to the word count in rates, so that one word can't dominate a short text.
EXTRA_WORDS = 50

_MAX_ENTRIES = 2000
_STEM_BYTES = (7, 8, 9)
_WORD_BYTES = 64
_MATCH_BYTES = 6

# Rate at which a string's presence score in a text saturates at 1. Lower rates scale linearly.
_SIGNIFICANT_RATE = 1 / 200

# An entry's gain (toxic texts covered minus non-toxic texts covered) must exceed this threshold.
_MIN_GAIN = 2.0

# Decay factor applied to a text's weight for each entry that covers it, so that no text dominates.
_COVERED_WEIGHT = 0.9

_MIN_NON_TOXIC_COUNT = 3

# zstandard stores a block uncompressed unless it saves a few bytes, and starts no match near the end
# of a block or dictionary. Padding avoids both; the paddings differ so they never match each other.
_WINDOW_PADDING = b"\1" * 24
_DICTIONARY_PADDING = b"\0" * 8


class _Candidate(NamedTuple):
    """The toxic ``texts`` containing a string, its ``presence`` in each, and its non-toxic total (``cost``)."""

    texts: np.ndarray
    presence: np.ndarray
    cost: float


@dataclass(frozen=True)
class DictionaryPair:
    toxic: bytes = b""
    ordinary: bytes = b""

    @classmethod
    def train(cls, words: Words, is_toxic: np.ndarray) -> "DictionaryPair":
        """Build the toxic dictionary, then add its common false positives to the non-toxic one."""
        pair = cls(b"\0".join(_select_covering_entries(words, is_toxic)))

        counts = np.bincount(words.filter(~is_toxic).codes)
        frequent_codes = np.argsort(-counts, kind="stable")[
            : np.sum(counts >= _MIN_NON_TOXIC_COUNT)
        ]
        false_positives = words.vocabulary.take(frequent_codes)
        for _ in range(_MAX_ENTRIES):
            savings = pair.savings(false_positives)
            if not savings.any():
                break
            worst_idx = savings.argmax()
            pair = cls(
                pair.toxic, pair.ordinary + f"\0 {false_positives[worst_idx]} ".encode()
            )
            savings[worst_idx] = 0
            false_positives = false_positives.filter(savings > 0)
        return pair

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes the toxic dictionary saves over the non-toxic one per window, floored at 0.

        Most windows have no match in the toxic dictionary, so compression is skipped for them.
        """
        padded = _pad_with_spaces(windows)
        has_match = pc.match_substring_regex(padded, self._matches()).to_numpy(
            zero_copy_only=False
        )
        payloads = [
            b"\n" + window + _WINDOW_PADDING
            for window in padded.filter(has_match).to_pylist()
        ]
        toxic_sizes, non_toxic_sizes = (
            _compressed_lengths(payloads, d) for d in (self.toxic, self.ordinary)
        )
        savings = np.zeros(len(windows), np.int64)
        savings[has_match] = np.maximum(non_toxic_sizes - toxic_sizes, 0)
        return savings

    def _matches(self) -> str:
        """Build a regex for the shortest substrings of toxic entries that the compressor can match."""
        substrings = {
            entry[start : start + _MATCH_BYTES]
            for entry in self.toxic.split(b"\0")
            for start in range(len(entry) - _MATCH_BYTES + 1)
        }
        escaped = (
            "\\x" + substring.hex(" ").replace(" ", "\\x")
            for substring in sorted(substrings)
        )
        return "|".join(escaped) or "^$"


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MATCH_BYTES,
        search_log=6,
        hash_log=14,
        chain_log=14,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _DICTIONARY_PADDING + dict_content + _DICTIONARY_PADDING,
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(" ", texts, " ", "").cast(pa.binary())


def _select_covering_entries(words: Words, is_toxic: np.ndarray) -> list[bytes]:
    """Greedily select the words and stems that cover the most toxic and fewest non-toxic texts."""
    candidates: dict[bytes, _Candidate] = {}
    for length in (*_STEM_BYTES, _WORD_BYTES):
        candidates.update(_find_candidate_prefixes(words, is_toxic, length))

    selected, weights = [], np.ones(len(is_toxic))
    # Lazy greedy: gains never increase, so recompute one only when it reaches the top of the heap.
    heap = [(-math.inf, entry) for entry in sorted(candidates)]
    while heap and len(selected) < _MAX_ENTRIES:
        neg_cached_gain, entry = heapq.heappop(heap)
        texts, presence, cost = candidates[entry]
        gain = (presence * weights[texts]).sum() - cost
        if gain == -neg_cached_gain:
            selected.append(entry)
            weights[texts] *= _COVERED_WEIGHT
        elif gain > _MIN_GAIN:
            heapq.heappush(heap, (-gain, entry))
    return selected


def _find_candidate_prefixes(
    words: Words, is_toxic: np.ndarray, length: int
) -> dict[bytes, _Candidate]:
    """Return word prefixes of up to ``length`` bytes whose initial gain exceeds ``_MIN_GAIN``."""
    prefixes = pc.binary_slice(
        _pad_with_spaces(words.vocabulary), 0, length
    ).dictionary_encode()
    word_to_prefix = prefixes.indices.to_numpy()
    totals = np.zeros((2, len(prefixes.dictionary)))
    toxic_rows = []
    for text_idx, (start, stop) in enumerate(words.ranges()):
        prefix_ids, counts = np.unique(
            word_to_prefix[words.codes[start:stop]], return_counts=True
        )
        presence = np.minimum(
            counts / (stop - start + EXTRA_WORDS) / _SIGNIFICANT_RATE, 1
        )
        totals[int(is_toxic[text_idx]), prefix_ids] += presence
        if is_toxic[text_idx]:
            toxic_rows.append((text_idx, prefix_ids, presence))

    cost, benefit = totals
    is_candidate = benefit - cost > _MIN_GAIN
    postings_by_prefix = defaultdict(list)
    for text_idx, prefix_ids, presence in toxic_rows:
        for i in np.flatnonzero(is_candidate[prefix_ids]):
            postings_by_prefix[prefix_ids[i]].append((text_idx, presence[i]))
    return {
        prefixes.dictionary[prefix_id].as_py(): _Candidate(
            *map(np.array, zip(*postings)), cost[prefix_id]
        )
        for prefix_id, postings in postings_by_prefix.items()
    }
