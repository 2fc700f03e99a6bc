"""An R-tree of count vectors that generates candidates for set similarity search.

A set's tokens are hashed into buckets, and the bucket counts form the coordinates of a point. The overlap of two
sets is at most the sum of their element-wise minima. The same sum against a bounding box's upper corner bounds
the overlap with every set in the box, so entire subtrees can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from haulhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
)

_FANOUT = 16
# The overlap bound is tight only when each hash bucket holds few tokens.
_TOKENS_PER_GROUP = 2


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check whether two sets have a Jaccard similarity of at least ``threshold_pct``. Accepts arrays or columns."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


class CountTree:
    """A packed R-tree over non-empty sets of hashed ``tokens``. The children of node ``i`` start at ``i * fanout``."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        n_buckets = max(len(tokens) // len(sizes) // _TOKENS_PER_GROUP, 8)
        flat_indices = counts_to_segment_ids(sizes) * n_buckets + tokens % n_buckets
        self._points = (
            np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
            .astype(np.int32)
            .reshape(-1, n_buckets)
        )
        self._sizes = sizes
        self._sets = self._packing_order(np.arange(len(sizes)))
        self._leaf_of_set = np.argsort(self._sets)

        # Build the levels bottom-up. Each node stores its upper corner, minimum set size and remaining set count.
        corners = self._points[self._sets]
        min_sizes = sizes[self._sets]
        set_counts = np.ones(len(sizes), np.int64)
        self._levels = [(corners, min_sizes, set_counts)]
        while len(corners) > _FANOUT:
            child_starts = np.arange(0, len(corners), _FANOUT)
            corners = np.maximum.reduceat(corners, child_starts)
            min_sizes = np.minimum.reduceat(min_sizes, child_starts)
            set_counts = np.add.reduceat(set_counts, child_starts)
            self._levels.append((corners, min_sizes, set_counts))

    def __len__(self) -> int:
        return int(self._levels[-1][2].sum())

    def __contains__(self, number: int) -> bool:
        return bool(self._levels[0][2][self._leaf_of_set[number]])

    def candidates(self, number: int, threshold_pct: int) -> np.ndarray:
        """Return the remaining sets whose similarity upper bound with set ``number`` meets the threshold."""
        point = self._points[number]
        size = self._sizes[number]
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes, set_counts in reversed(self._levels):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(set_counts)]
            nodes = nodes[set_counts[nodes] > 0]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[nodes], max_overlap),
                    threshold_pct,
                )
            ]
        return self._sets[nodes]

    def remove(self, set_ids: np.ndarray) -> None:
        nodes = self._leaf_of_set[set_ids]
        for _, _, set_counts in self._levels:
            np.subtract.at(set_counts, nodes, 1)
            nodes = nodes // _FANOUT

    def _packing_order(self, set_ids: np.ndarray) -> np.ndarray:
        """Order sets by recursively splitting on the highest-variance axis, so packed nodes hold nearby points."""
        if len(set_ids) <= _FANOUT:
            return set_ids
        points = self._points[set_ids]
        set_ids = set_ids[
            np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
        ]
        split = 1 << (len(set_ids) - 1).bit_length() - 1
        return np.concatenate(
            [self._packing_order(set_ids[:split]), self._packing_order(set_ids[split:])]
        )


def find_spanning_edges(
    tokens: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> Iterator[tuple]:
    """Yield label pairs that form a spanning forest of the similarity graph. Each set's tokens must be sorted.

    Sets that share a label are already connected. The traversal removes each set from the tree when it is visited,
    so a cluster of mutual near-duplicates costs one lookup instead of one comparison per pair.
    """
    tree = CountTree(tokens, sizes)
    offsets = counts_to_offsets(sizes)
    unique_labels, groups, group_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    members = np.argsort(groups)
    group_offsets = counts_to_offsets(group_sizes)

    def pop_groups(group_ids: np.ndarray) -> list[int]:
        set_ids = members[
            concat_ranges(group_offsets[group_ids], group_sizes[group_ids])
        ]
        tree.remove(set_ids)
        return set_ids.tolist()

    def find_similar_sets(number: int) -> np.ndarray:
        candidates = tree.candidates(number, threshold_pct)
        if not len(candidates):
            return candidates
        query_tokens = tokens[offsets[number] : offsets[number + 1]]
        candidate_tokens = tokens[concat_ranges(offsets[candidates], sizes[candidates])]
        overlap = segment_sums(
            query_tokens.take(
                np.searchsorted(query_tokens, candidate_tokens), mode="clip"
            )
            == candidate_tokens,
            sizes[candidates],
        )
        return candidates[
            is_similar(overlap, len(query_tokens), sizes[candidates], threshold_pct)
        ]

    # Process the largest group last: the tree is empty by then, so its members need no lookups.
    for group in np.argsort(group_sizes):
        frontier = (
            pop_groups(group[None]) if members[group_offsets[group]] in tree else []
        )
        while frontier and len(tree):
            if len(
                adjacent_groups := np.unique(groups[find_similar_sets(frontier.pop())])
            ):
                frontier += pop_groups(adjacent_groups)
                yield from (
                    (unique_labels[group], label)
                    for label in unique_labels[adjacent_groups]
                )
