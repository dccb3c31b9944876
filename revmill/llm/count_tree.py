"""An R-tree over token count vectors for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of per-group token counts.
The overlap of two sets is at most the sum of the element-wise minima of their vectors, and a
bounding box gives an upper bound for all vectors it contains (Zhang et al., "A transformation-based
framework for KNN set similarity search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from revmill.llm.arrays import parent_row_indices

FANOUT, LEAF_SETS = 4, 16
PROBE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class _BoundingBox:
    """A tree node with its member sets, their per-group maximum counts and their size range."""

    members: np.ndarray
    corner: np.ndarray
    smallest: int
    largest: int
    children: list[_BoundingBox]


class CountTree:
    """Searches the first ``n_indexed`` sets for a Jaccard similarity of at least ``percent``.

    ``tokens`` and ``offsets`` form a ragged array of hashes, sorted ascending within each set.
    Tokens unique to one set may be omitted, as long as they are counted in ``sizes``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        n_indexed: int,
        percent: int,
        groups: int,
    ) -> None:
        self._sets = np.split(tokens, offsets[1:-1])
        self._sizes, self._percent = sizes, percent
        flat_indices = parent_row_indices(np.diff(offsets)) * groups + tokens % groups
        counts = np.bincount(flat_indices, minlength=len(sizes) * groups).reshape(
            -1, groups
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._root = self._load(np.arange(n_indexed))

    def links(
        self, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (probe, member, exact overlap) for each similar indexed set with a lower index.

        Sets with the same label are not compared. The caller may merge labels between results, so
        that a cluster of near-duplicates costs one comparison per member instead of one per pair.
        """
        stack = [
            (self._root, probes[start : start + PROBE_BATCH_SIZE])
            for start in range(0, len(probes), PROBE_BATCH_SIZE)
        ]
        while stack:
            box, active_probes = stack.pop()
            if len(active_probes := self._reaching(box, active_probes, labels)):
                stack += [(child, active_probes) for child in reversed(box.children)]
                for member in [] if box.children else box.members.tolist():
                    yield from self._verified(member, active_probes, labels)

    def _load(self, members: np.ndarray) -> _BoundingBox:
        """Bulk-load top-down, splitting on the widest dimension. Set size counts as a dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > LEAF_SETS:
            extents = np.ptp(points, axis=0)
            sort_key = (
                sizes if np.ptp(sizes) >= extents.max() else points[:, extents.argmax()]
            )
            n_children = min(FANOUT, -(-len(members) // LEAF_SETS))
            sorted_members = members[np.argsort(sort_key, kind="stable")]
            children = [
                self._load(part) for part in np.array_split(sorted_members, n_children)
            ]
        return _BoundingBox(
            members, points.max(axis=0), sizes.min(), sizes.max(), children
        )

    def _reaching(
        self, box: _BoundingBox, probes: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        member_labels = labels[box.members]
        if (member_labels == member_labels[0]).all():
            probes = probes[labels[probes] != member_labels[0]]
        sizes = self._sizes[probes]
        nearest_sizes = np.clip(sizes, box.smallest, box.largest)
        probes = probes[
            self._suffices(np.minimum(sizes, nearest_sizes), sizes + nearest_sizes)
        ]
        max_overlap = self._most_shared(probes, box.corner)
        return probes[self._suffices(max_overlap, self._sizes[probes] + box.smallest)]

    def _verified(
        self, member: int, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        probes = probes[(probes > member) & (labels[probes] != labels[member])]
        size_sums = self._sizes[probes] + self._sizes[member]
        is_candidate = self._suffices(
            self._most_shared(probes, self._points[member]), size_sums
        )
        member_set = self._sets[member]
        for probe, size_sum in np.column_stack([probes, size_sums])[
            is_candidate
        ].tolist():
            if labels[probe] != labels[member]:
                probe_set = self._sets[probe]
                overlap = np.count_nonzero(
                    member_set.take(member_set.searchsorted(probe_set), mode="clip")
                    == probe_set
                )
                if self._suffices(overlap, size_sum):
                    yield probe, member, overlap

    def _most_shared(self, probes: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
        return np.minimum(self._points[probes], max_counts).sum(axis=1, dtype=np.int64)

    def _suffices(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (size_sum - overlap)
