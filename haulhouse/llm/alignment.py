"""Approximate passage matching: a q-gram lemma filter on diagonal bands, followed by banded alignment.

If a *probe* of m characters occurs with at most k edits, then at least m - q + 1 - kq of its q-grams occur
unchanged, on at most k + 1 adjacent diagonals (text position minus probe position). Diagonals are grouped in bins
of k + 1, and a *band* is two adjacent bins, so bands overlap and one of them contains all those hits. Only bands
with enough hits are aligned, and the filter has no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haulhouse.llm.arrays import (
    merge_intervals,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    chunk_by_size,
    counts_to_starts,
    to_struct_list_array,
)
from haulhouse.llm.texts import SPACE, Characters, ngram_hashes

_HITS_AT_ONCE = 1 << 17
_ALIGNMENT_BATCH_SIZE = 1 << 13
_PADDING_CODE = 0


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching of an item. Lengths are in normalized characters.

    Items are split into probes of ``probe_chars``, one every ``stride`` and one at the end. A shorter item is a single
    probe, and items under ``min_chars`` are skipped to avoid chance matches. A probe's edit budget is ``edit_share`` of
    its length, capped so that one q-gram stays intact. A smaller ``q`` allows more edits but is less selective.

    Each window of ``excerpt_words`` words that may be too short to contain such a probe gets an additional probe,
    so an excerpt of that many words is found at any offset.
    """

    probe_chars: int = 80
    stride: int = 20
    min_chars: int = 24
    edit_share: float = 0.075
    q: int = 9
    excerpt_words: int = 13

    def __post_init__(self) -> None:
        if not (
            0 < self.q <= self.min_chars <= self.probe_chars
            and self.stride > 0
            and self.edit_share >= 0
        ):
            raise ValueError(
                "Needs 0 < q <= min_chars <= probe_chars, a positive stride and no negative share."
            )
        if self.excerpt_words < 1:
            raise ValueError("An excerpt needs at least one word.")

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.floor(self.edit_share * lengths + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )

    def min_hits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on the number of shared q-grams."""
        return lengths - self.q + 1 - self.q * self.max_edits(lengths)


class QGramIndex:
    """An inverted index from q-grams to their positions in the given items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, tolerance: MatchTolerance):
        characters = Characters(texts, digits=True)
        lengths = np.diff(characters.offsets) - 2
        is_indexable = lengths >= tolerance.min_chars
        self._tolerance = tolerance
        self._item_ids = item_ids.filter(is_indexable)
        self._codes = characters.codes
        self._starts = characters.offsets[:-1][is_indexable] + 1
        lengths = lengths[is_indexable]
        self._bin_width = int(tolerance.max_edits(np.array(tolerance.probe_chars))) + 1
        self._longest = int(lengths.max(initial=0))

        self._probe_starts, self._probe_lengths = _build_probes(
            self._codes, self._starts, lengths, tolerance
        )
        self._probe_reach = np.maximum.accumulate(
            self._probe_starts + self._probe_lengths
        )
        self._probe_items = (
            np.searchsorted(self._starts, self._probe_starts, "right") - 1
        )
        self._probe_min_hits = tolerance.min_hits(self._probe_lengths)
        first_probes = np.searchsorted(self._probe_starts, self._starts)
        self._item_min_hits = np.minimum.reduceat(self._probe_min_hits, first_probes)

        gram_counts = lengths - tolerance.q + 1
        hashes = self._hashes(self._codes)[concat_ranges(self._starts, gram_counts)]
        order = np.argsort(hashes)
        self._gram_hashes = hashes[order]
        self._gram_items = counts_to_segment_ids(gram_counts)[order].astype(np.int32)
        self._gram_offsets = concat_ranges(0, gram_counts)[order].astype(np.int32)
        bucket_bits = min(len(hashes).bit_length() + 4, 23)
        self._bucket_shift = 32 - bucket_bits
        bucket_sizes = np.bincount(
            hashes >> self._bucket_shift, minlength=1 << bucket_bits
        )
        self._occupied = bucket_sizes > 0
        self._bucket_starts = counts_to_offsets(bucket_sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the ``item_id``, ``start`` and ``end`` of the spans matched by an item's probes."""
        characters = Characters(texts, digits=True)
        matches = [np.empty((4, 0), np.int64)]
        for hits in self._hits(characters.codes):
            regions = self._regions(characters, *hits)
            for batch_start in range(0, regions.shape[1], _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._align(
                        characters,
                        *regions[:, batch_start : batch_start + _ALIGNMENT_BATCH_SIZE],
                    )
                )
        rows, items, starts, ends = np.concatenate(matches, axis=1)
        first_indices, ends = merge_intervals(
            rows * len(self._starts) + items, starts, ends
        )
        starts, inclusive_ends = characters.origins(
            np.stack([starts[first_indices], ends - 1])
        )
        counts = np.bincount(rows[first_indices], minlength=len(texts))
        return to_struct_list_array(
            counts,
            item_id=self._item_ids.take(items[first_indices]),
            start=starts,
            end=inclusive_ends + 1,
        )

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram. Collisions only add hits, so they cannot cause false negatives."""
        hashes = ngram_hashes(codes, self._tolerance.q)
        hashes *= 0x85EBCA6B
        return hashes

    def _hits(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text position, item and item offset of shared q-grams, in batches overlapping by a probe length."""
        hashes = self._hashes(codes)
        buckets = hashes >> self._bucket_shift
        positions = np.flatnonzero(self._occupied.take(buckets))
        buckets = buckets.take(positions)
        bucket_starts = self._bucket_starts.take(buckets)
        counts = self._bucket_starts.take(buckets + 1) - bucket_starts
        for batch in chunk_by_size(counts, _HITS_AT_ONCE):
            overlap_end = (
                positions[batch.stop - 1]
                + self._tolerance.probe_chars
                + self._bin_width
            )
            batch = slice(batch.start, np.searchsorted(positions, overlap_end))
            text_positions = np.repeat(positions[batch], counts[batch])
            grams = concat_ranges(bucket_starts[batch], counts[batch])
            match_indices = np.flatnonzero(
                self._gram_hashes.take(grams) == hashes.take(text_positions)
            )
            grams = grams.take(match_indices)
            yield text_positions.take(match_indices), self._gram_items.take(
                grams
            ), self._gram_offsets.take(grams)

    def _regions(
        self,
        characters: Characters,
        at: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the text row, probe and lowest diagonal of each band that meets its probe's q-gram lemma bound."""
        bins = (at - offsets + self._longest) // self._bin_width

        # A probe's hits are a subset of its item's hits, so counting per item first prunes most of them cheaply.
        keys = items.astype(np.int64) << 32 | bins
        bands = _filter_candidate_bands(keys, self._item_min_hits)
        is_candidate_bin = np.zeros(int(bins.max(initial=0)) + 2, bool)
        is_candidate_bin[bands & 0xFFFFFFFF] = is_candidate_bin[
            (bands & 0xFFFFFFFF) + 1
        ] = True
        candidates = np.flatnonzero(is_candidate_bin.take(bins))
        rows = characters.text_at(at[candidates])
        items = items[candidates]
        offsets = offsets[candidates]
        bins = bins[candidates]

        positions = self._starts[items] + offsets
        first_probes = np.searchsorted(self._probe_reach, positions + self._tolerance.q)
        counts = np.maximum(
            np.searchsorted(self._probe_starts, positions, "right") - first_probes, 0
        )
        hit_indices = counts_to_segment_ids(counts)
        probes = concat_ranges(first_probes, counts)
        in_probe = (
            positions[hit_indices] + self._tolerance.q
            <= self._probe_starts[probes] + self._probe_lengths[probes]
        )
        hit_indices = hit_indices[in_probe]
        probes = probes[in_probe]
        pairs, pair_indices = np.unique(
            rows[hit_indices] << 32 | probes, return_inverse=True
        )
        rows, probes = pairs >> 32, pairs & 0xFFFFFFFF
        bands = _filter_candidate_bands(
            pair_indices << 32 | bins[hit_indices], self._probe_min_hits[probes]
        )
        diagonals = (bands & 0xFFFFFFFF) * self._bin_width - self._longest
        return np.stack([rows[bands >> 32], probes[bands >> 32], diagonals])

    def _align(
        self,
        characters: Characters,
        rows: np.ndarray,
        probes: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the text row, item, start and end of each region's best alignment, if within the edit budget."""
        items = self._probe_items[probes]
        lengths = self._probe_lengths[probes]
        offsets = self._probe_starts[probes] - self._starts[items]
        # An alignment with k edits stays within k diagonals of each of its hits.
        max_drift = self._bin_width - 1
        width = 2 * self._bin_width + 2 * max_drift
        height = int(lengths.max())
        window_starts, text_starts, text_ends = (
            diagonals + offsets - max_drift,
            *characters.offsets[[rows, rows + 1]],
        )

        positions = window_starts + np.arange(height + width - 1)[:, None]
        in_bounds = (positions >= text_starts) & (positions < text_ends)
        windows = np.where(
            in_bounds, characters.codes.take(positions, mode="clip"), _PADDING_CODE
        )
        patterns = self._codes.take(
            self._starts[items] + offsets + np.arange(height)[:, None], mode="clip"
        )
        edits, starts, ends = compute_banded_alignments(patterns, lengths, windows)
        starts, ends = np.clip(
            window_starts + np.stack([starts, ends]), text_starts, text_ends
        )
        return np.stack([rows, items, starts, ends])[
            :, edits <= self._tolerance.max_edits(lengths)
        ]


def compute_banded_alignments(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the edit distance, start and end of each pattern's best alignment to a substring of its window.

    Arrays have one column per pattern. Only ``len(windows) - len(patterns) + 1`` diagonals are computed.
    """
    width = len(windows) - len(patterns) + 1
    # Each cell is encoded as edits * width + starting diagonal, so a single minimum tracks both.
    diagonals = np.arange(width, dtype=np.int32)[:, None]
    costs = np.repeat(diagonals, len(lengths), axis=1)
    final_costs = np.empty_like(costs)
    for row, pattern_codes in enumerate(patterns):
        next_costs = costs + (windows[row : row + width] != pattern_codes) * np.int32(
            width
        )
        np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
        costs = (
            np.minimum.accumulate(next_costs - diagonals * width) + diagonals * width
        )
        np.copyto(final_costs, costs, where=lengths == row + 1)
    edits, starts = np.divmod(final_costs.min(axis=0), width)
    return np.stack([edits, starts, final_costs.argmin(axis=0) + lengths])


def _build_probes(
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    tolerance: MatchTolerance,
) -> np.ndarray:
    """Return the offset in ``codes`` and the length of each probe for the items at ``starts``, sorted by offset."""
    probe_lengths = np.minimum(lengths, tolerance.probe_chars)
    counts = -((probe_lengths - lengths) // tolerance.stride) + 1
    items = counts_to_segment_ids(counts)
    offsets = np.minimum(
        concat_ranges(0, counts) * tolerance.stride, (lengths - probe_lengths)[items]
    )
    strided_probes = np.stack([starts[items] + offsets, probe_lengths[items]])

    positions = concat_ranges(starts - 1, lengths + 2)
    spaces = positions[codes[positions] == SPACE]
    space_items = np.searchsorted(starts - 1, spaces, "right")
    n_words = tolerance.excerpt_words
    span_lengths = spaces[n_words:] - spaces[:-n_words] - 1
    is_short = (span_lengths >= tolerance.min_chars) & (
        span_lengths < tolerance.probe_chars + tolerance.stride - 1
    )
    excerpts = np.stack(
        [spaces[:-n_words] + 1, np.minimum(span_lengths, tolerance.probe_chars)]
    )
    return np.unique(
        np.hstack(
            [
                strided_probes,
                excerpts[
                    :, is_short & (space_items[n_words:] == space_items[:-n_words])
                ],
            ]
        ),
        axis=1,
    )


def _filter_candidate_bands(keys: np.ndarray, min_hits: np.ndarray) -> np.ndarray:
    """Return the distinct ``group << 32 | bin`` keys whose bin and the next together reach the group's ``min_hits``."""
    keys = np.sort(keys)
    min_threshold = min(int(min_hits.min(initial=len(keys) + 1)), len(keys) + 1)
    positions = np.flatnonzero(
        keys[min_threshold - 1 :] - keys[: len(keys) - min_threshold + 1] <= 1
    )
    candidates = np.unique(keys[positions])
    hit_counts = np.searchsorted(keys, candidates + 2) - np.searchsorted(
        keys, candidates
    )
    return candidates[hit_counts >= min_hits[candidates >> 32]]
