"""An inverted index with BM25 weights, searched by block-max WAND (Ding and Suel, 2011).

Scores are normalized by each item's score against itself, so a single threshold applies to every
item: the fraction of the item's weight that a query must match.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from tripmart.llm.words import expand_ranges, lengths_to_offsets

ITEMS_PER_BLOCK = 16

# Standard BM25 parameters: term frequency saturation and length normalization.
_K1 = 1.2
_B = 0.75

_NUM_SLOTS = 1 << 22

# Number of block maxima summed per batch, which bounds memory usage during a search.
_CELLS_AT_ONCE = 1 << 20


class Bm25Index:
    """Posting lists for 64-bit terms, with each term's maximum weight per block of items."""

    def __init__(self, items: Sequence[np.ndarray]) -> None:
        lengths = np.array([len(terms) for terms in items])
        self.terms, term_ids = np.unique(np.concatenate(items), return_inverse=True)
        self._slot_in_use = np.zeros(_NUM_SLOTS, bool)
        self._slot_in_use[self.terms & (_NUM_SLOTS - 1)] = True

        item_ids = np.repeat(np.arange(len(items)), lengths)
        postings, term_freq = np.unique(
            term_ids * len(items) + item_ids, return_counts=True
        )
        posting_term, self.items = np.divmod(postings, len(items))
        doc_freq = np.bincount(posting_term)
        idf = np.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths / lengths.mean())
        weights = (
            idf[posting_term]
            * term_freq
            * (_K1 + 1)
            / (term_freq + length_norm[self.items])
        )
        self.weights = weights / np.bincount(self.items, weights)[self.items]
        self.posting_bounds = lengths_to_offsets(doc_freq)
        self.term_max = np.maximum.reduceat(self.weights, self.posting_bounds[:-1])

        self._block_count = len(items) // ITEMS_PER_BLOCK + 1
        cells, cell_starts, self.cell_of_posting = np.unique(
            posting_term * self._block_count + self.items // ITEMS_PER_BLOCK,
            return_index=True,
            return_inverse=True,
        )
        cell_term, self._cell_block = np.divmod(cells, self._block_count)
        self._cell_bounds = lengths_to_offsets(np.bincount(cell_term))
        self.cell_max = np.maximum.reduceat(self.weights, cell_starts)

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the indexed terms in ``terms``, and their term ids."""
        positions = np.flatnonzero(self._slot_in_use[terms & (_NUM_SLOTS - 1)])
        term_ids = np.searchsorted(self.terms, terms[positions]) % len(self.terms)
        is_indexed = self.terms[term_ids] == terms[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, item, score) with a score at or above the threshold.

        The parallel arrays hold the distinct term ids of multiple queries, sorted by query. Most
        queries can't reach the threshold in any block and are pruned in vectorized batches.
        """
        is_candidate = np.bincount(queries, self.term_max[terms])[queries] >= threshold
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        cell_counts = np.bincount(
            queries, self._cell_bounds[terms + 1] - self._cell_bounds[terms]
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(cell_counts)[queries] // _CELLS_AT_ONCE))
            + 1
        )
        for batch in zip(
            np.split(queries, split_points), np.split(terms, split_points)
        ):
            for query in self._live_queries(*batch, threshold):
                start, stop = np.searchsorted(queries, [query, query + 1])
                for item, score in self._wand(terms[start:stop].tolist(), threshold):
                    yield query, item, score

    def _live_queries(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[int]:
        starts = self._cell_bounds[terms]
        pair_idx, cell_idx = expand_ranges(
            starts, self._cell_bounds[terms + 1] - starts
        )
        blocks, block_idx = np.unique(
            queries[pair_idx] * self._block_count + self._cell_block[cell_idx],
            return_inverse=True,
        )
        candidate_blocks = blocks[
            np.bincount(block_idx, self.cell_max[cell_idx]) >= threshold
        ]
        return np.unique(candidate_blocks // self._block_count).tolist()

    def _wand(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        cursors = [_PostingsCursor(self, term) for term in terms]
        while True:
            cursors = sorted(
                (c for c in cursors if c.item is not None), key=lambda c: c.item
            )
            pivot = _find_pivot(cursors, threshold)
            if pivot is None:
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_end = (pivot // ITEMS_PER_BLOCK + 1) * ITEMS_PER_BLOCK
            for cursor in leading:
                cursor.advance(pivot)

            if sum(cursor.block_max(block_end) for cursor in leading) < threshold:
                # No item can qualify before the block ends or another term's postings begin.
                next_item = min(
                    [
                        block_end,
                        *(cursor.item for cursor in cursors[len(leading) :][:1]),
                    ]
                )
            else:
                next_item = pivot + 1
                score = sum(
                    cursor.weight() for cursor in leading if cursor.item == pivot
                )
                if score >= threshold:
                    yield pivot, score
            for cursor in leading:
                cursor.advance(next_item)


class _PostingsCursor:
    """Cursor over one term's posting list. ``item`` is ``None`` once the list is exhausted."""

    def __init__(self, index: Bm25Index, term: int) -> None:
        self._index = index
        self._place, self._stop = index.posting_bounds[term : term + 2].tolist()
        self.term_max: float = index.term_max.item(term)
        self.item: int | None = index.items.item(self._place)

    def advance(self, target: int) -> None:
        if self.item is not None and self.item < target:
            self._place = bisect_left(
                self._index.items, target, self._place + 1, self._stop
            )
            self.item = (
                self._index.items.item(self._place)
                if self._place < self._stop
                else None
            )

    def weight(self) -> float:
        return self._index.weights.item(self._place)

    def block_max(self, block_end: int) -> float:
        if self.item is None or self.item >= block_end:
            return 0.0
        return self._index.cell_max.item(self._index.cell_of_posting.item(self._place))


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> int | None:
    """Return the first item at which the cumulative score upper bound reaches the threshold."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.term_max
        if upper_bound >= threshold:
            return cursor.item
    return None
