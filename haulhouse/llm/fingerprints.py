"""Fixed-size fingerprints for identifying the paragraphs that differ between two versions of a text.

A paragraph is a non-blank line with surrounding whitespace stripped. Its digest is its XXH64 hash, seeded with the
number of previous occurrences, so duplicates are counted separately. A fingerprint is an invertible Bloom lookup
table of a text's digests. It is independent of paragraph order.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from haulhouse.functions import ColumnOrName, as_column
from haulhouse.llm import invertible_bloom
from haulhouse.llm.arrays import to_list_array
from haulhouse.llm.documents import sanitize_text
from haulhouse.llm.invertible_bloom import NUM_HASHES, PeelResult
from haulhouse.llm.tasks import Columns, make_text_udf

DEFAULT_CELLS = 24

_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


def fingerprint(text: ColumnOrName = "text", cells: int = DEFAULT_CELLS) -> Column:
    """Compute the fingerprint of ``text``, using 24 bytes per cell. Null or blank text yields all zeros."""
    _validate_cell_count(cells)

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": _serialize_tables(
                invertible_bloom.build_tables(*_build_digest_sets(texts), cells)
            )
        }

    return make_text_udf(fingerprint_batch, "fingerprint binary")(sanitize_text(text))[
        "fingerprint"
    ]


def compare_fingerprints(
    old: ColumnOrName, new: ColumnOrName, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints, returning a struct of ``removed`` digests, ``added`` digests and ``likeness``.

    ``likeness`` is the Jaccard similarity of the two versions' paragraphs, or 1 if both are empty. All three fields
    are null if too many paragraphs differ to decode, which starts at about ``cells / 2`` differences. A null input
    is treated as an empty fingerprint.
    """
    _validate_cell_count(cells)

    def deserialize_tables(fingerprints: pa.Array) -> np.ndarray:
        buffer = b"".join(fingerprints.fill_null(bytes(24 * cells)).to_pylist())
        return np.frombuffer(buffer, "<u8").reshape(len(fingerprints), cells, 3)

    def compare_batch(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> Columns:
        old_tables = deserialize_tables(old_fingerprints)
        return _build_diff_columns(
            invertible_bloom.peel(old_tables - deserialize_tables(new_fingerprints)),
            invertible_bloom.count_keys(old_tables),
        )

    return make_text_udf(compare_batch, _DIFF_SCHEMA)(as_column(old), as_column(new))


def compare_versions(
    old: ColumnOrName, new: ColumnOrName, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts like ``compare_fingerprints``, doubling the table size until peeling succeeds.

    The result is never null. The struct also includes ``cells`` (the table size that succeeded),
    ``old_fingerprint`` and ``new_fingerprint``.
    """
    _validate_cell_count(cells)
    schema = (
        f"{_DIFF_SCHEMA}, cells long, old_fingerprint binary, new_fingerprint binary"
    )
    return make_text_udf(partial(_compare_texts, cells=cells), schema, 2 << 20)(
        sanitize_text(old), sanitize_text(new)
    )


def hash_paragraphs(text: str) -> list[int]:
    """Return the unsigned digest of each paragraph, in order. Diff results store them as signed 64-bit integers."""
    last_occurrence: dict[bytes, int] = {}
    digests = []
    for paragraph in filter(None, map(bytes.strip, text.encode().splitlines())):
        last_occurrence[paragraph] = occurrence = last_occurrence.get(paragraph, -1) + 1
        digests.append(xxh64_intdigest(paragraph, occurrence))
    return digests


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % NUM_HASHES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {NUM_HASHES}."
        )


def _build_digest_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # A key inserted twice can never be peeled, so deduplicate the digests in case of hash collisions.
    digest_sets = [set(hash_paragraphs(text)) for text in texts.to_pylist()]
    return np.array([key for keys in digest_sets for key in keys], np.uint64), np.array(
        [len(keys) for keys in digest_sets]
    )


def _serialize_tables(tables: np.ndarray) -> list[bytes]:
    return [table.tobytes() for table in tables]


def _compare_texts(old_texts: pa.Array, new_texts: pa.Array, cells: int) -> Columns:
    digest_sets = _build_digest_sets(old_texts), _build_digest_sets(new_texts)
    old_tables, new_tables = (
        invertible_bloom.build_tables(keys, counts, cells)
        for keys, counts in digest_sets
    )
    fingerprints = {
        "old_fingerprint": _serialize_tables(old_tables),
        "new_fingerprint": _serialize_tables(new_tables),
    }

    pending = np.ones(len(old_texts), bool)
    cells_used = np.full(len(old_texts), cells)
    results = []
    while pending.any():
        rows = np.flatnonzero(pending)
        peeled = invertible_bloom.peel(old_tables - new_tables)
        is_complete = peeled.complete[peeled.tables]
        results.append(
            (
                rows[peeled.tables[is_complete]],
                peeled.keys[is_complete],
                peeled.signs[is_complete],
            )
        )
        pending[rows[peeled.complete]] = False
        cells_used[pending] = cells = 2 * cells
        old_tables, new_tables = (
            invertible_bloom.build_tables(
                keys[np.repeat(pending, counts)], counts[pending], cells
            )
            for keys, counts in digest_sets
        )
    recovered = PeelResult(*map(np.concatenate, zip(*results)), complete=~pending)
    return {
        **_build_diff_columns(recovered, old_sizes=digest_sets[0][1]),
        "cells": cells_used,
        **fingerprints,
    }


def _build_diff_columns(peeled: PeelResult, old_sizes: np.ndarray) -> Columns:
    decoded_indices = pa.array(np.arange(len(old_sizes)), mask=~peeled.complete)

    def collect_keys(sign: int) -> tuple[pa.Array, np.ndarray]:
        table_ids = peeled.tables[peeled.signs == sign]
        keys = peeled.keys[peeled.signs == sign].view(np.int64)
        counts = np.bincount(table_ids, minlength=len(old_sizes))
        return (
            to_list_array(keys[np.lexsort((keys, table_ids))], counts).take(
                decoded_indices
            ),
            counts,
        )

    (removed, n_removed), (added, n_added) = collect_keys(1), collect_keys(-1)
    similarity = 1 - (n_removed + n_added) / np.maximum(old_sizes + n_added, 1)
    return {
        "removed": removed,
        "added": added,
        "likeness": pa.array(similarity).take(decoded_indices),
    }
