"""Vectorized word splitting and n-gram hashing for batches of texts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, stored as ``codes`` into a ``vocabulary``.

    Text ``i`` consists of ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def concat(cls, parts: Sequence["Words"]) -> "Words":
        merged = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        code_map = merged.indices.to_numpy()
        starts = lengths_to_offsets([len(p.vocabulary) for p in parts])
        codes = np.concatenate(
            [code_map[start:][part.codes] for part, start in zip(parts, starts)]
        )
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(merged.dictionary, codes, lengths_to_offsets(lengths))

    def filter(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by ``mask``, keeping the same vocabulary."""
        lengths = np.diff(self.bounds)
        codes = self.codes[np.repeat(mask, lengths)]
        return Words(self.vocabulary, codes, lengths_to_offsets(lengths[mask]))

    def ranges(self) -> Iterator[tuple[int, int]]:
        return pairwise(self.bounds.tolist())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word. Hashes are stable across batches."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.vocabulary).to_numpy()[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric words, so matching ignores case and punctuation."""
    cleaned = pc.replace_substring_regex(
        texts, _NON_ASCII_SYMBOL_PATTERN, " "
    ).to_pylist()
    normalized = [
        text.casefold().encode().translate(_ASCII_SYMBOLS_TO_SPACES) for text in cleaned
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def split_at_boundaries(
    texts: pa.Array, is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Words:
    """Split texts between adjacent bytes where ``is_boundary`` is true, preserving every byte."""
    encoded = as_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    boundary_mask = np.zeros(len(data) + 1, bool)
    boundary_mask[1:-1] = is_boundary(data[:-1], data[1:])
    boundary_mask[text_starts] = True
    starts = np.flatnonzero(boundary_mask).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return Words.of(words, np.searchsorted(starts, text_starts))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` consecutive word hashes."""
    return reduce_sliding_windows(
        hashes, ngram_size, lambda left, right: mix64(mix64(left) + right)
    )


def reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by recursively combining its two halves, which may overlap."""
    if window_size == 1:
        return values
    shift = window_size // 2
    halves = reduce_sliding_windows(values, window_size - shift, combine)
    return combine(halves[:-shift], halves[shift:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values.

    Equivalent to ``np.unique``, which is several times slower because it hashes before sorting.
    """
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
