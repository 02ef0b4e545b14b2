"""A compressed prefix tree of ordered sets for Jaccard similarity search and clustering."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np


class UnionFind:
    """A disjoint-set forest of labels. The root of each component is its smallest label."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def find(self, label: int) -> int:
        parent = self._parent
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    def join(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parent[max_root] = min_root

    def links(self) -> list[tuple[int, int]]:
        """Return a ``(label, root)`` edge for each non-root label."""
        return [(label, self.find(label)) for label in self._parent]


@dataclass
class _Node:
    """A tree node whose incoming ``edge`` is a sequence of items shared by all sets in its subtree."""

    edge: np.ndarray
    smallest: int  # minimum set size in the subtree
    remaining: int  # maximum number of items after the edge on any path in the subtree
    label: (
        int | None
    )  # a label from the subtree's component, if all its sets are known to share one
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[tuple[int, int]] = field(
        default_factory=list
    )  # (size, label) of sets ending here


class PrefixTree:
    """Stores sets as paths of ascending item ids below ``alphabet_size``, common items first.

    A path may omit items that are unique to its set, so the set's ``size`` is passed separately.
    """

    def __init__(self, alphabet_size: int, threshold: Fraction) -> None:
        self.classes = UnionFind()
        self._tops: dict[int, _Node] = {}
        self._probed = np.zeros(alphabet_size, bool)
        self._needed, self._whole = threshold.as_integer_ratio()

    def insert(self, path: np.ndarray, size: int, label: int) -> None:
        siblings = self._tops
        while len(path):
            node = siblings.setdefault(int(path[0]), _Node(path, size, 0, label))
            prefix_len = _common_prefix_length(node.edge, path)
            if prefix_len < len(node.edge):
                child = replace(node, edge=node.edge[prefix_len:])
                node.edge, node.remaining = node.edge[
                    :prefix_len
                ], child.remaining + len(child.edge)
                node.children, node.ending = {int(child.edge[0]): child}, []
            path = path[prefix_len:]
            node.smallest, node.remaining = min(node.smallest, size), max(
                node.remaining, len(path)
            )
            if not self._is_settled(node, label):
                node.label = None
            if not len(path):
                node.ending.append((size, label))
            siblings = node.children

    def link(self, path: np.ndarray, size: int, label: int) -> None:
        """Merge the component of ``label`` with that of every stored set meeting the threshold."""
        for other_label in self.similar(path, size, outside=label):
            self.classes.join(label, other_label)

    def similar(
        self, path: np.ndarray, size: int, outside: int | None = None
    ) -> Iterator[int]:
        """Yield the labels of stored sets that meet the similarity threshold.

        The overlap with an edge is computed once for its whole subtree. A subtree is pruned if the
        remaining items on either side are too few to reach the threshold, or if all its sets are
        already in the same component as the label ``outside``.
        """
        self._probed[path] = True
        stack = [(node, 0) for node in self._tops.values()]
        while stack:
            node, overlap = stack.pop()
            if outside is not None and self._is_settled(node, outside):
                continue
            overlap += int(np.count_nonzero(self._probed[node.edge]))
            probe_remaining = len(path) - int(path.searchsorted(node.edge[-1], "right"))
            if not self._is_similar(
                overlap + min(probe_remaining, node.remaining), size, node.smallest
            ):
                continue
            for other_size, other_label in node.ending:
                if self._is_similar(overlap, size, other_size):
                    yield other_label
            stack.extend((child, overlap) for child in node.children.values())
        self._probed[path] = False

    def _is_similar(self, overlap: int, size: int, other_size: int) -> bool:
        return overlap * self._whole >= self._needed * (size + other_size - overlap)

    def _is_settled(self, node: _Node, label: int) -> bool:
        return node.label is not None and self.classes.find(
            node.label
        ) == self.classes.find(label)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
