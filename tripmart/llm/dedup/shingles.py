"""Word shingle sets and a corpus-wide ordering of shingles by ascending frequency."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripmart.functions.sql import alias_exprs
from tripmart.llm.tasks import map_slices
from tripmart.llm.words import (
    hash_ngrams,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
)

# Shingles are hashed into a fixed number of counters to bound the collect and broadcast size.
_NUM_COUNTERS = 1 << 22

_LENGTH_BITS = 6


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingles of each ASCII-lowercased text as sorted keys.

    A shorter text is a single shingle, and a text with no words has none. A key has a hash in its
    low 58 bits and the inverted shingle length in its high bits, so that long shingles, which tend
    to be rare, sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    offsets = lengths_to_offsets(words.lengths())
    inverted_lengths = np.maximum(
        (1 << _LENGTH_BITS) - 1 - (offsets[width:] - offsets[:-width]), 0
    )
    keys = inverted_lengths.astype(np.uint64) << (64 - _LENGTH_BITS)
    keys |= hash_ngrams(hashes, width) >> _LENGTH_BITS
    return [
        (
            sorted_distinct(keys[start : stop - width + 1])
            if stop - start >= width
            else hash_ngrams(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in words.ranges()
    ]


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by estimated frequency, then by key. Any fixed order gives the same matches."""

    width: int
    levels: Broadcast

    @classmethod
    def learn(cls, texts: DataFrame, width: int) -> "ShingleOrder":
        """Estimate corpus-wide frequencies from shingles that occur in multiple texts of a slice."""

        def count_repeats(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in slices:
                shingles = np.concatenate(build_shingle_sets(batch["text"], width))
                keys, counts = np.unique(shingles, return_counts=True)
                yield [
                    (keys[counts > 1] % _NUM_COUNTERS).astype(np.int32),
                    counts[counts > 1],
                ]

        repeats = map_slices(texts, count_repeats, "counter int, texts long").groupBy(
            "counter"
        )
        log_counts = repeats.agg(
            *alias_exprs(level="tinyint(log2(sum(texts)))")
        ).toArrow()
        levels = np.zeros(_NUM_COUNTERS, np.int8)
        levels[log_counts["counter"].to_numpy()] = log_counts["level"].to_numpy()
        # In a large corpus every counter is in use, so subtract the median as a noise floor.
        levels = np.maximum(levels - int(np.median(levels)), 0)
        return cls(width, texts.sparkSession.sparkContext.broadcast(levels))

    def commonness(self, keys: np.ndarray) -> np.ndarray:
        """Return each shingle's frequency level: 0 if rare, plus one per doubling of its count."""
        return self.levels.value[keys & (_NUM_COUNTERS - 1)]

    def rarest_first(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return the indices that sort the keys by ascending frequency level, then by key."""
        return np.argsort(self.commonness(sorted_keys), kind="stable")
