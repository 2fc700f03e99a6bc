"""Compresses token ids with a range coder driven by an adaptive mixture of order-0, order-1 and order-2 models.

Ids are split into blocks. Each block resets the model and the coder and stores its own alphabet and checksums, so
it can be validated and decoded independently. Range coding is sequential, so a block is split into *lanes* of
consecutive ids that are coded in lockstep. The lanes share the block's model, which is updated from all lanes after
each *round* of a few steps. All arithmetic is exact, so the output is byte-identical on every machine.

A block starts with little-endian uint32 fields: CRC-32 of the rest of the block, CRC-32 of the ids, number of ids,
and the sizes of the two sections that follow: the delta-encoded, deflated alphabet, and the code as 3-byte digits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from haulhouse.llm.arrays import counts_to_starts

IDS_PER_BLOCK = 1 << 22
MAX_ID = (1 << 20) - 1

_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<IIII")
_IDS_PER_LANE = 512
_STEPS_PER_ROUND = 32
_ORDER_2_BITS = 16

# Probabilities are fixed-point in units of 1 / _PROBABILITY_SCALE. Small ranges are renormalized by one digit.
_PROBABILITY_BITS = _DIGIT_BITS = 24
_PROBABILITY_SCALE = 1 << _PROBABILITY_BITS
_FULL_RANGE = 1 << 2 * _DIGIT_BITS
_RENORMALIZE_THRESHOLD = 1 << 28

# Confidence is in units of 2 ** -_CONFIDENCE_BITS. Predictions with a hit rate below 1 / _MAX_MISSES are replaced.
_CONFIDENCE_BITS = 12
_MAX_MISSES = 12
_HIT_INCREMENT = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails a checksum."""


def encode(ids: np.ndarray, block_ids: int = IDS_PER_BLOCK) -> list[bytes]:
    """Encode token ids into blocks of ``block_ids`` ids each. The last block may be shorter."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not 0 < block_ids <= IDS_PER_BLOCK or ids.max(initial=0) > MAX_ID:
        raise ValueError(
            f"A block holds 1 to {IDS_PER_BLOCK} ids, none of them above {MAX_ID}."
        )
    return [
        _encode_block(ids[start : start + block_ids])
        for start in range(0, len(ids), block_ids)
    ]


def decode(data: bytes) -> np.ndarray:
    """Decode token ids from zero or more concatenated blocks."""
    remaining = memoryview(data)
    decoded = [np.empty(0, "<u4")]
    while remaining:
        ids, remaining = _decode_block(remaining)
        decoded.append(ids)
    return np.concatenate(decoded)


class _ContextPredictor:
    """Predicts the next symbol for each context, with a confidence based on the prediction's hit rate."""

    def __init__(self, n_contexts: int):
        # For cache locality, an entry packs the prediction and confidence, and a record the hit and visit counts.
        self._entries = np.zeros(n_contexts, np.uint32)
        self._records = np.zeros(n_contexts, np.int64)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted symbol and its confidence for each context."""
        entries = _take_unchecked(self._entries, contexts)
        return (entries >> _CONFIDENCE_BITS).view(np.int32), (
            entries & (1 << _CONFIDENCE_BITS) - 1
        ).view(np.int32)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Update hit statistics, replacing predictions that have a low hit rate with the context's latest symbol."""
        entries = self._entries
        is_hit = _take_unchecked(entries, contexts) >> _CONFIDENCE_BITS == symbols.view(
            np.uint32
        )
        np.add.at(self._records, contexts, is_hit * _HIT_INCREMENT + 1)
        last_seen = np.zeros(len(entries), np.int32)
        np.maximum.at(
            last_seen, contexts, np.arange(1, len(contexts) + 1, dtype=np.int32)
        )

        visited = (last_seen > 0).nonzero()[0]
        stats = _take_unchecked(self._records, visited)
        keep_mask = (stats >> 32) * _MAX_MISSES >= stats & _HIT_INCREMENT - 1
        stats *= keep_mask
        candidates = _take_unchecked(
            symbols, _take_unchecked(last_seen, visited) - 1
        ).view(np.uint32)
        predictions = (
            candidates
            + ((_take_unchecked(entries, visited) >> _CONFIDENCE_BITS) - candidates)
            * keep_mask
        )
        confidence = _fast_floor_divide(
            32 * (stats >> 32) + 1 << _CONFIDENCE_BITS - 5,
            (stats & _HIT_INCREMENT - 1) + 1,
        )
        self._records[visited], entries[visited] = (
            stats,
            predictions << _CONFIDENCE_BITS | confidence.view(np.uint32),
        )


class _AdaptiveModel:
    """Adaptive model of a block's *symbols*, which are the indices of its ids in the block's alphabet."""

    def __init__(self, n_symbols: int):
        self.order_1 = _ContextPredictor(n_symbols)
        self.order_2 = _ContextPredictor(1 << _ORDER_2_BITS)
        self._counts = np.ones(n_symbols, np.int64)
        self._rescale()

    def learn(self, rows: np.ndarray) -> None:
        """Update the model with one round of symbols. ``rows`` starts with the two preceding rows as context."""
        second_previous = rows[:-2].ravel()
        previous = rows[1:-1].ravel()
        symbols = rows[2:].ravel()
        for predictor, contexts in zip(
            (self.order_1, self.order_2), _context_indices(second_previous, previous)
        ):
            predictor.learn(contexts, symbols)
        self._counts += np.bincount(symbols, minlength=len(self._counts))
        self._rescale()

    def _rescale(self) -> None:
        """Rebuild the order-0 tables, allocating ``slots`` in proportion to counts, with at least one per symbol."""
        self.slots = _fast_floor_divide(self._counts << 16, self._counts.sum()) + 1
        self.first_slots = counts_to_starts(self.slots).astype(np.int32)
        self.symbol_of_slot = np.repeat(
            np.arange(len(self.slots), dtype=np.int32), self.slots
        )


class _MixtureDistribution:
    """Next-symbol distribution for each pair of context symbols ``second_previous`` and ``previous``.

    With prediction confidences c1 and c2, P = c2 * order 2 + (1 - c2) * (c1 * order 1 + (1 - c1) * order 0).
    """

    def __init__(
        self, model: _AdaptiveModel, second_previous: np.ndarray, previous: np.ndarray
    ):
        ctx_1, ctx_2 = _context_indices(second_previous, previous)
        n_slots = len(model.symbol_of_slot)
        self._model = model
        (self._guess_1, conf_1), (self._guess_2, conf_2) = model.order_1.predict(
            ctx_1
        ), model.order_2.predict(ctx_2)
        self._weight_2 = (_PROBABILITY_SCALE - n_slots >> _CONFIDENCE_BITS) * conf_2
        self._weight_1 = (
            _PROBABILITY_SCALE - n_slots - self._weight_2 >> _CONFIDENCE_BITS
        ) * conf_1
        self._slot_weight = _fast_floor_divide(
            _PROBABILITY_SCALE - self._weight_2 - self._weight_1, n_slots
        )

    def intervals(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative probability below each symbol and the symbol's own probability."""
        indices = symbols.astype(np.intp)
        starts = self._slot_weight * _take_unchecked(self._model.first_slots, indices)
        sizes = self._slot_weight * _take_unchecked(self._model.slots, indices)
        for prediction, weight in (
            (self._guess_1, self._weight_1),
            (self._guess_2, self._weight_2),
        ):
            starts += weight * (prediction < symbols)
            sizes += weight * (prediction == symbols)
        return starts, sizes

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets`` (the inverse CDF)."""
        # A prediction's weight sits at the start of its symbol's interval. Removing both weights leaves only order 0.
        first_slots = self._model.first_slots
        start_1 = self._slot_weight * _take_unchecked(first_slots, self._guess_1)
        start_2 = self._slot_weight * _take_unchecked(first_slots, self._guess_2)
        start_2 += self._weight_1 * (self._guess_1 < self._guess_2)
        for start, weight in ((start_2, self._weight_2), (start_1, self._weight_1)):
            targets = np.maximum(np.minimum(targets, start), targets - weight)
        return _take_unchecked(
            self._model.symbol_of_slot, _fast_floor_divide(targets, self._slot_weight)
        )


def _context_indices(
    second_previous: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pair_hash = (
        second_previous.view(np.uint32) * 0x85EBCA6B + previous.view(np.uint32)
    ) * 0x9E3779B1
    return previous.astype(np.intp), (pair_hash >> 32 - _ORDER_2_BITS).astype(np.intp)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for indices known to be valid. Skipping the bounds check is about twice as fast."""
    return table.take(indices, mode="clip")


def _fast_floor_divide(dividend: np.ndarray, divisor: np.ndarray | int) -> np.ndarray:
    """Compute integer division in floating point, which is several times faster and exact below 2 ** 52."""
    return (dividend / divisor).astype(np.int32)


def _allocate_rows(n_ids: int) -> np.ndarray:
    """Allocate a zeroed matrix with one column per lane and one row per step, plus two leading context rows."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return np.zeros((2 + -(-n_ids // n_lanes), n_lanes), np.int32)


def _iter_rounds(rows: np.ndarray, model: _AdaptiveModel) -> Iterator[np.ndarray]:
    """Yield each round's rows, preceded by two context rows, and update the model between rounds.

    Early rounds are shorter because that is when the model changes most.
    """
    offset = 0
    while True:
        n_steps = min(offset // 2 + 1, _STEPS_PER_ROUND)
        yield (round_rows := rows[offset : offset + 2 + n_steps])
        offset += n_steps
        if offset >= len(rows) - 2:
            return
        model.learn(round_rows)


def _range_encode(rows: np.ndarray, n_symbols: int) -> np.ndarray:
    """Encode all lanes and return their digits in the order the decoder reads them."""
    model = _AdaptiveModel(n_symbols)
    width = np.full(rows.shape[1], _FULL_RANGE)
    steps = []
    for round_rows in _iter_rounds(rows, model):
        for second_previous, previous, row in zip(
            round_rows, round_rows[1:], round_rows[2:]
        ):
            starts, sizes = _MixtureDistribution(
                model, second_previous, previous
            ).intervals(row)
            width >>= _PROBABILITY_BITS
            low_increment = width * starts
            width *= sizes
            renorm_lanes = (width < _RENORMALIZE_THRESHOLD).nonzero()[0]
            width[renorm_lanes] <<= _DIGIT_BITS
            steps.append((low_increment, renorm_lanes))

    # A lane's code is the sum of its lower-bound increments. Add them in reverse order to propagate carries.
    low, digits = np.zeros_like(width), []
    while steps:
        low_increment, renorm_lanes = steps.pop()
        digits.append(low[renorm_lanes])
        low[renorm_lanes] = digits[-1] >> _DIGIT_BITS
        low += low_increment
    return (
        np.concatenate([low >> _DIGIT_BITS, low, *reversed(digits)])
        & (1 << _DIGIT_BITS) - 1
    )


def _range_decode(digits: np.ndarray, rows: np.ndarray, n_symbols: int) -> None:
    """Decode ``digits`` into ``rows`` in place."""
    model = _AdaptiveModel(n_symbols)
    n_lanes = rows.shape[1]
    width = np.full(n_lanes, _FULL_RANGE)
    offset = (digits[:n_lanes] << _DIGIT_BITS) + digits[n_lanes : 2 * n_lanes]
    digits = digits[2 * n_lanes :]
    for round_rows in _iter_rounds(rows, model):
        for second_previous, previous, row in zip(
            round_rows, round_rows[1:], round_rows[2:]
        ):
            width >>= _PROBABILITY_BITS
            mixture = _MixtureDistribution(model, second_previous, previous)
            row[:] = mixture.symbols_at(_fast_floor_divide(offset, width))
            starts, sizes = mixture.intervals(row)
            offset -= width * starts
            width *= sizes
            renorm_lanes = (width < _RENORMALIZE_THRESHOLD).nonzero()[0]
            width[renorm_lanes] <<= _DIGIT_BITS
            offset[renorm_lanes] = (offset[renorm_lanes] << _DIGIT_BITS) + digits[
                : len(renorm_lanes)
            ]
            digits = digits[len(renorm_lanes) :]


def _ids_to_symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet of distinct ids and the symbol matrix. The last lane is zero-padded."""
    is_present = np.bincount(ids) > 0
    rows = _allocate_rows(len(ids))
    symbols = _take_unchecked(counts_to_starts(is_present).astype(np.int32), ids)
    rows[2:] = (
        np.pad(symbols, (0, rows[2:].size - len(ids))).reshape(rows.shape[1], -1).T
    )
    return np.flatnonzero(is_present), rows


def _encode_block(ids: np.ndarray) -> bytes:
    alphabet, rows = _ids_to_symbols(ids)
    code = (
        _range_encode(rows, len(alphabet))
        .astype("<u4")
        .view([("digit", "V3"), ("zero", "V1")])["digit"]
        .tobytes()
    )
    compressed_alphabet = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"), 1)
    body = (
        _HEADER.pack(zlib.crc32(ids), len(ids), len(compressed_alphabet), len(code))
        + compressed_alphabet
        + code
    )
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def _decode_block(data: memoryview) -> tuple[np.ndarray, memoryview]:
    """Decode the first block and return its ids and the remaining bytes."""
    alphabet_start = _CHECKSUM.size + _HEADER.size
    if len(data) < alphabet_start:
        raise CorruptBlockError("A block's header is cut short.")
    ids_checksum, n_ids, alphabet_bytes, code_bytes = _HEADER.unpack_from(
        data, _CHECKSUM.size
    )
    code_start = alphabet_start + alphabet_bytes
    end = alphabet_start + alphabet_bytes + code_bytes
    if len(data) < end or (
        zlib.crc32(data[_CHECKSUM.size : end]),
    ) != _CHECKSUM.unpack_from(data):
        raise CorruptBlockError("A block fails its checksum.")

    alphabet = np.frombuffer(
        zlib.decompress(data[alphabet_start:code_start]), "<u4"
    ).cumsum(dtype="<u4")
    # Read each 3-byte digit as a uint32 that includes the preceding byte, then shift that byte out.
    digits = np.ndarray(code_bytes // 3, "<u4", data, code_start - 1, strides=(3,)) >> 8
    _range_decode(digits.astype(np.int64), rows := _allocate_rows(n_ids), len(alphabet))
    ids = _take_unchecked(alphabet, rows[2:].T.ravel()[:n_ids])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("A block decodes to other ids than were written.")
    return ids, data[end:]
