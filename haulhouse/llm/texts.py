"""Vectorized splitting of text batches into words or characters, without per-element Python objects."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulhouse.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    counts_to_starts,
    to_list_array,
    to_string_array,
)

SPACE = 32
_HASH_MULTIPLIER_64 = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_32 = 0x9E3779B1
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated UTF-8 bytes and text offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(empty, texts, empty, space)
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


class Words:
    """A batch of texts split into words on space, tab, line feed, vertical tab, form feed and carriage return.

    Words are indexed across the whole batch. Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        data, offsets = utf8_bytes(texts)
        self._data = (
            data + (data - ord("A") < 26).view(np.uint8) * 32 if lower_ascii else data
        )
        self._in_word = (data != SPACE) & (data - ord("\t") > 4)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        word_offsets = np.searchsorted(self._starts, offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def strings(self) -> pa.StringArray:
        return to_string_array(self._data[self._in_word], self._lengths)

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Split ``word_indices`` into groups of size ``counts`` and join each group's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.strings().take(word_indices), counts), " "
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self._data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_windows[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return splitmix64(
                chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER_64
            )

        hashes = hash_chunks(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        n_extra_chunks = (self._lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        byte_offsets = concat_ranges(1, n_extra_chunks) * 8
        tail_hashes = hash_chunks(
            self._starts[word_indices] + byte_offsets,
            self._lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_starts(n_extra_chunks)
        )
        return hashes


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``size`` unsigned ``values``, in the input dtype."""
    n_ngrams = max(len(values) - size + 1, 0)
    hashes = values[:n_ngrams].copy()
    for shift in range(1, size):
        hashes *= _HASH_MULTIPLIER_64 if values.itemsize == 8 else _HASH_MULTIPLIER_32
        hashes += values[shift : shift + n_ngrams]
    return hashes


class Characters:
    """The normalized code points of a batch of texts: lowercased letters and, optionally, digits.

    Runs of other characters collapse to a single space, and each text starts and ends with a space.
    Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, digits: bool = False):
        code_points = np.frombuffer(
            str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
        )
        normalized = _build_normalization_table(digits).take(code_points)
        self._source_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        self._kept = normalized != SPACE
        self._kept[1:] |= self._kept[:-1]
        self._kept[self._source_offsets[:-1]] = True
        self.codes = normalized[self._kept]
        self.offsets = self._source_offsets - np.searchsorted(
            np.flatnonzero(~self._kept), self._source_offsets
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``codes`` to the index of the text that contains it."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def origins(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``codes`` to its zero-based code point offset in the original text."""
        text_indices = self.text_at(positions)
        source_positions = (
            np.flatnonzero(self._kept)[positions]
            - self._source_offsets[text_indices]
            - 1
        )
        return np.clip(
            source_positions, 0, np.diff(self._source_offsets)[text_indices] - 3
        )


@cache
def _build_normalization_table(digits: bool) -> np.ndarray:
    """Build a lookup table that maps each code point to its normalized form."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.view("<U1")
    table = np.where(
        (np.strings.isalnum if digits else np.strings.isalpha)(characters),
        code_points,
        SPACE,
    )
    uppercase = np.flatnonzero(np.strings.istitle(characters) & (table != SPACE))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
