"""Binary fuse filters (Graf and Lemire, 2022) with vectorized construction and lookup."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tripmart.llm.words import mix64, sorted_distinct


@dataclass(frozen=True)
class FuseFilter:
    """An immutable filter over 64-bit keys: about 9 bits per key, 1/256 false positive rate.

    A key maps to one cell in each of three consecutive segments, and these XOR to its fingerprint.
    """

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        keys = sorted_distinct(keys)
        size = max(len(keys), 2)
        # Use the segment length and size factor that the paper recommends for 3-wise filters.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 16)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_cells = (
            max(math.ceil(size * size_factor / segment_length), 3) * segment_length
        )
        attempts = (
            cls(seed, segment_length, np.zeros(num_cells, np.uint8)) for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hash1 = mix64(mix64(keys.view(np.uint64) + np.uint64(self.seed)))
        hash2 = mix64(hash1)
        start_segment = (hash1 % (len(self.cells) // self.segment - 2)).astype(np.int64)
        offsets = (hash2.view(np.int64)[:, None] >> [8, 24, 40]) & (self.segment - 1)
        return (
            start_segment[:, None] + [0, 1, 2]
        ) * self.segment + offsets, hash2.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order.

        Returns False in the rare case that some keys cannot be peeled with this seed.
        """
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, cell_indices, np.arange(len(keys))[:, None])

        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[peeled]
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled[:, None])
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_cells in reversed(layers):
            current_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ current_xor
        return True
