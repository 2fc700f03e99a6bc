"""A compressed FM-index over word IDs that tracks the document of each match.

The suffix array is discarded once the index is built. Only two wavelet trees are kept: one over the Burrows-Wheeler
transform, for backward search, and one over the document ID of each sorted suffix. Searches are vectorized across
queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from haulhouse.llm.arrays import BitVector, counts_to_offsets, counts_to_starts

_LEAF = -1


class _WaveletLevel(NamedTuple):
    """The nodes at one level of a wavelet tree. All left children are numbered before the right children.

    ``bits`` marks the elements routed to the right child, i.e. those greater than or equal to their node's pivot.
    An element's position in the next level is its rank among elements with the same bit, plus its child's shift.
    """

    bits: BitVector
    pivots: np.ndarray
    shifts: np.ndarray
    children: np.ndarray


class WaveletTree:
    """A wavelet tree in which each node splits its symbol range into two parts of roughly equal frequency.

    Frequent symbols get short paths, so the bit vectors take little more than the sequence's zero-order entropy.
    Every symbol from 0 to the maximum must occur in the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        offsets = counts_to_offsets(np.bincount(sequence, minlength=2))
        self._levels: list[_WaveletLevel] = []
        self.n_bits = 0
        lows = np.array([0])
        highs = np.array([len(offsets) - 1])
        while len(lows):
            pivots = np.clip(
                np.searchsorted(offsets, (offsets[lows] + offsets[highs]) // 2),
                lows + 1,
                highs - 1,
            )
            goes_right = sequence >= np.repeat(
                pivots.astype(sequence.dtype), offsets[highs] - offsets[lows]
            )
            left = sequence.compress(~goes_right)
            right = sequence.compress(goes_right)

            lows = np.concatenate([lows, pivots])
            highs = np.concatenate([pivots, highs])
            sizes = offsets[highs] - offsets[lows]
            is_internal = highs - lows > 1
            start_ranks = counts_to_starts(sizes) - np.repeat(
                [0, len(left)], len(pivots)
            )
            # Leaf elements map to their positions in the sorted sequence.
            shifts = (
                np.where(
                    is_internal, counts_to_starts(sizes * is_internal), offsets[lows]
                )
                - start_ranks
            )
            children = np.where(is_internal, counts_to_starts(is_internal), _LEAF)
            self._levels.append(
                _WaveletLevel(BitVector(goes_right), pivots, shifts, children)
            )
            self.n_bits += len(sequence)
            sequence = np.concatenate([left, right])[np.repeat(is_internal, sizes)]
            lows = lows[is_internal]
            highs = highs[is_internal]

    def descend(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse to each symbol's leaf with a position range, given as a ``[start, end)`` column of ``bounds``.

        Returns the bounds of the symbol's in-range occurrences in the stably sorted sequence, and the number of
        smaller symbols in the range.
        """
        results = np.empty_like(bounds)
        n_smaller = np.empty(len(symbols), np.int64)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        n_skipped = 0
        for level in self._levels:
            goes_right = symbols >= level.pivots.take(nodes)
            ones = level.bits.rank(bounds)
            zeros = bounds - ones
            n_skipped = n_skipped + (zeros[1] - zeros[0]) * goes_right
            children = nodes + goes_right * len(level.pivots)
            bounds = zeros + (ones - zeros) * goes_right + level.shifts.take(children)
            nodes = level.children.take(children)
            if len(done := np.flatnonzero(nodes == _LEAF)):
                results[:, active[done]], n_smaller[active[done]] = (
                    bounds.take(done, axis=1),
                    n_skipped[done],
                )
                if len(done) == len(active):
                    break
                remaining = np.flatnonzero(nodes != _LEAF)
                state = active, nodes, n_skipped, symbols, bounds
                active, nodes, n_skipped, symbols, bounds = (
                    values.take(remaining, axis=-1) for values in state
                )
        return results, n_smaller


class FmIndex:
    """An index for patterns of up to ``depth`` symbols. ``doc_ids`` maps each sequence position to its document.

    Symbols and document IDs must be contiguous integers starting at 0. Each segment of a document must end with a
    separator that appears in no pattern.
    """

    def __init__(self, symbols: np.ndarray, doc_ids: np.ndarray, depth: int):
        suffix_array = _sort_rotations(symbols, depth)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._documents = WaveletTree(doc_ids[suffix_array])

    def matching_statistics(
        self,
        stream: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """For each end, return the length of the longest ``stream[end - length : end]`` found in an earlier document.

        A document is earlier if its ID is less than the query's entry in ``doc_ids``. Each match is capped at the
        query's entry in ``max_lengths``, which must be positive.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, int(max_lengths.max(initial=0)) + 1):
            bounds, _ = self._transform.descend(stream[ends[active] - length], bounds)
            found = self._documents.descend(doc_ids[active], bounds)[1] > 0
            lengths[active[found]] = length
            remaining = np.flatnonzero(found & (max_lengths[active] > length))
            if not len(remaining):
                break
            active = active[remaining]
            bounds = bounds.take(remaining, axis=1)
        return lengths


def _sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation start positions sorted by at least their first ``depth`` symbols, using prefix doubling.

    Ties can be in any order, since backward search for patterns within that depth never splits a group of ties.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        keys = ranks * len(symbols) + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = counts_to_offsets(np.diff(keys[order]) != 0)
