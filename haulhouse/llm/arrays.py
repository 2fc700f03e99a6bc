"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment lengths (``counts``)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_starts(counts: np.ndarray) -> np.ndarray:
    return counts_to_offsets(counts)[:-1]


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group.

    Returns the index of each merged interval's first input interval and the merged end, sorted by group and start.
    """
    order = np.lexsort((starts, groups))
    # Offset each group past the previous one so that a single running maximum works across all groups.
    group_offsets = counts_to_segment_ids(find_runs(groups[order])[1]) * (
        int(ends.max(initial=0)) + 1
    )
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    run_starts, run_lengths = find_runs(
        np.cumsum(starts[order] + group_offsets > np.roll(max_ends, 1))
    )
    return (
        order[run_starts],
        max_ends[run_starts + run_lengths - 1] - group_offsets[run_starts],
    )


def deduplicate_segments(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and the new counts. Sorts the segments of ``values`` in place."""
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into balanced contiguous chunks. A chunk may exceed ``limit`` by less than its last item's size."""
    offsets = counts_to_offsets(sizes)
    total = int(offsets[-1]) + 1
    for start, count in zip(*find_runs(offsets[:-1] * -(-total // limit) // total)):
        yield slice(int(start), int(start + count))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_string_array(
    content: np.ndarray | pa.Buffer, lengths: np.ndarray
) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and the byte length of each string."""
    offsets = pa.array(counts_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(len(lengths), offsets, pa.py_buffer(content))


def to_struct_list_array(
    counts: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), counts
    )


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), _lengths(lists)


def from_struct_list_array(lists: pa.ListArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one flat array per struct field and the length of each list. Null lists are treated as empty."""
    return [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ], _lengths(lists)


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


class BitVector:
    """A packed bit vector that answers rank queries (set bits before a position) with a single popcount."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = counts_to_starts(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        # In NumPy, shifting by 64 yields zero, which is the correct result for a position at the start of a word.
        preceding_bits = self._words.take(word_indices) << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._ones_before.take(word_indices) + np.bitwise_count(preceding_bits)
