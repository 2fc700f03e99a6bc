"""Batched invertible Bloom lookup tables of 64-bit keys (Goodrich and Mitzenmacher, 2011).

A table has three equal-sized subtables, and each key is inserted into one cell of each. A cell stores a count, a key
sum and a hash sum, all modulo 2**64. Subtracting two tables therefore cancels any number of shared keys.
A batch of tables is an array of shape (tables, cells, 3).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from haulhouse.llm.arrays import counts_to_segment_ids, find_runs, splitmix64

NUM_HASHES = 3

_CELL_SEEDS = (
    np.arange(1, NUM_HASHES + 1, dtype=np.uint64)[:, None] * 0x9E3779B97F4A7C15
)


class PeelResult(NamedTuple):
    """The keys recovered from a batch, with their table indices and signs, and a mask of fully decoded tables."""

    tables: np.ndarray
    keys: np.ndarray
    signs: np.ndarray
    complete: np.ndarray


def build_tables(keys: np.ndarray, counts: np.ndarray, cells: int) -> np.ndarray:
    """Build one table per segment of ``keys``, with segment sizes given by ``counts``."""
    tables = np.zeros((len(counts), cells, 3), "<u8")
    _update_cells(
        tables, counts_to_segment_ids(counts), keys, np.ones(len(keys), np.int64)
    )
    return tables


def count_keys(tables: np.ndarray) -> np.ndarray:
    """Return the number of keys in each table."""
    return tables[:, :, 0].view(np.int64).sum(axis=1) // NUM_HASHES


def peel(tables: np.ndarray) -> PeelResult:
    """Repeatedly extract keys from pure (single-key) cells until no such cell remains. Modifies ``tables`` in place."""
    recovered = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    cells = tables.reshape(-1, 3)
    candidates = np.flatnonzero(cells[:, 0])
    while len(candidates):
        signs, key_sums, hash_sums = cells[candidates].T
        keys = key_sums * signs
        is_pure = (np.abs(signs.view(np.int64)) == 1) & (
            splitmix64(keys) == hash_sums * signs
        )
        table_ids = candidates[is_pure] // tables.shape[1]
        keys = keys[is_pure]
        signs = signs[is_pure].view(np.int64)
        # Deduplicate, since the same key may appear in multiple pure cells.
        order = np.lexsort((keys, table_ids))
        unique_indices = order[find_runs(table_ids[order], keys[order])[0]]
        recovered.append(
            (table_ids[unique_indices], keys[unique_indices], signs[unique_indices])
        )
        candidates = _update_cells(
            tables,
            table_ids[unique_indices],
            keys[unique_indices],
            -signs[unique_indices],
        )
    return PeelResult(
        *map(np.concatenate, zip(*recovered)), complete=~tables.any(axis=(1, 2))
    )


def _update_cells(
    tables: np.ndarray, table_ids: np.ndarray, keys: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Add or subtract each key in its table, and return the flat indices of the updated cells."""
    subtable_size = tables.shape[1] // NUM_HASHES
    cell_offsets = (splitmix64(keys + _CELL_SEEDS) % subtable_size).view(np.int64)
    cells = (
        cell_offsets
        + subtable_size * (np.arange(NUM_HASHES)[:, None] + NUM_HASHES * table_ids)
    ).ravel()
    for field, values in enumerate((1, keys, splitmix64(keys))):
        np.add.at(
            tables.reshape(-1),
            3 * cells + field,
            np.tile(signs.view(np.uint64) * values, NUM_HASHES),
        )
    return cells
