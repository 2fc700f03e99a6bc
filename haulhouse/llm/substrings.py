"""Removes passages that also appear in an earlier document, using one FM-index per shard.

A *window* is a fixed number of consecutive words. Searching every shard for every document would take quadratic
time, so windows are partitioned by content to co-locate identical ones:

1. A window's *anchor* (its minimizer) is the minimum hash of its short word n-grams. Identical windows always share
   an anchor, and adjacent windows usually do.
2. Each repeated anchor is assigned a *home*, one of the position buckets it occurs in, which determines the shard for
   all its windows. The anchors of duplicated text share a home, so that text is shuffled as long *segments*.
3. Each shard builds an FM-index of its segments, queries it with the same segments, and reports the intervals whose
   matching statistics against earlier documents reach the window length.
4. Very frequent anchors are salted across several shards to limit skew. The earliest occurrences of their windows in
   each shard are then compared across shards with an aggregation.

Hashes are only used for partitioning. Matching compares the words themselves, so the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.llm.arrays import (
    from_struct_list_array,
    merge_intervals,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
    splitmix64,
    counts_to_starts,
    segment_sums,
    to_struct_list_array,
)
from haulhouse.llm.documents import DOCUMENT_KEY_COLUMNS, select_keyed_texts
from haulhouse.llm.fm_index import FmIndex
from haulhouse.llm.storage import settle, materialize_result
from haulhouse.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    get_shuffle_partitions,
    make_text_udf,
)
from haulhouse.llm.texts import Words, ngram_hashes
from haulhouse.operators.combine import lookup_join

WINDOW_WORDS = 13

_ANCHOR_WORDS = 5
# Long documents are split into position buckets so that their duplicates do not all go to one shard.
_WINDOWS_PER_POSITION_BUCKET = 1024
# One backward search resolves several adjacent windows, so start with a large stride and then fill in the gaps.
_STRIDES = (20, 10, 5, 1)
_SEARCH_BATCH_SIZE = 1 << 14
_SLICE_BYTES = 1 << 20
_KEY_SCHEMA = "doc_id long, text_hash long"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = 500_000,
    anchor_copies: int = 256,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Words are compared without normalization, and windows are matched against the original input. Returns each row's
    ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (``start`` and ``end`` as zero-based word offsets)
    and the ``text`` of the remaining words joined by single spaces. Null text is treated as empty. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.

    Each shard receives about ``shard_words`` windows and at most about ``anchor_copies`` occurrences of any anchor.
    Both settings bound task memory and do not affect the result.
    """
    texts = select_keyed_texts(documents)
    texts_with_ids = texts.filter(F.col("doc_id").isNotNull())
    spans = materialize_result(
        lambda: _find_repeated_spans(texts_with_ids, window, shard_words, anchor_copies)
    )
    remove_udf = make_text_udf(
        _remove_spans,
        "n_words long, n_removed long, spans array<struct<start long, end long>>, text string",
    )
    return (
        texts.join(spans, DOCUMENT_KEY_COLUMNS, "left")
        .select("doc_id", remove_udf("text", "spans").alias("cut"))
        .select("doc_id", "cut.*")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_words: int, anchor_copies: int
) -> DataFrame:
    """Return the ``spans`` of repeated windows for each text that has any. Spans may overlap."""
    routes = _route_windows(texts, window, anchor_copies)
    n_routed_windows = routes.agg(F.sum("n_windows")).first()[0] or 0
    n_shards = max(
        n_routed_windows // shard_words + 1, get_shuffle_partitions(texts.sparkSession)
    )
    segments = map_slices(
        texts.join(routes, DOCUMENT_KEY_COLUMNS),
        partial(map, partial(_build_shard_segments, window=window, n_shards=n_shards)),
        f"shard int, {_KEY_SCHEMA}, start int, is_spread boolean, text string",
        _SLICE_BYTES,
    )
    span_schema = f"{_KEY_SCHEMA}, start int, end int, text string"
    candidates = settle(
        map_groups(
            segments.distinct(),
            ["shard"],
            partial(_search_shard, window=window),
            span_schema,
        )
    )

    unresolved = candidates.filter(F.col("text").isNotNull())
    min_doc_ids = unresolved.groupBy("text").agg(F.min("doc_id").alias("earliest"))
    cross_shard_repeats = lookup_join(unresolved, min_doc_ids, ["text"]).filter(
        F.col("doc_id") > F.col("earliest")
    )
    repeated = candidates.filter(F.col("text").isNull()).unionByName(
        cross_shard_repeats.drop("earliest")
    )
    return repeated.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _route_windows(texts: DataFrame, window: int, anchor_copies: int) -> DataFrame:
    """Return each text's runs of windows with a repeated anchor, each with its partition key ``target``."""
    find_anchors = partial(map, partial(_find_anchor_runs, window=window))
    anchors = map_slices(
        texts,
        find_anchors,
        f"{_KEY_SCHEMA}, anchor long, start int, n_windows int",
        _SLICE_BYTES,
    )
    bucketed = anchors.withColumn(
        "place",
        F.hash(
            *DOCUMENT_KEY_COLUMNS,
            F.floor(F.col("start") / _WINDOWS_PER_POSITION_BUCKET),
        ),
    )
    anchor_stats = bucketed.groupBy("anchor").agg(
        F.min("place").alias("home"), F.count("*").alias("copies")
    )
    # Round up to a power of two so that adjacent anchors in a passage usually get the same number of salts.
    n_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.col("copies") / anchor_copies)), F.lit(0))
    ).cast("long")
    shared_anchors = settle(
        anchor_stats.filter(F.col("copies") > 1).select(
            "anchor", "home", n_salts.alias("spread")
        )
    )

    partition_key = F.hash("home", F.pmod("place", "spread"))
    route = F.struct(
        "start",
        "n_windows",
        *alias_columns(target=partition_key, is_spread=F.col("spread") > 1),
    )
    by_text = bucketed.join(shared_anchors, "anchor").groupBy(DOCUMENT_KEY_COLUMNS)
    return settle(
        by_text.agg(
            F.collect_set(route).alias("routes"), F.sum("n_windows").alias("n_windows")
        )
    )


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> Columns:
    """Find runs of consecutive windows that share an anchor and a position bucket."""
    words = Words(batch["text"])
    anchor_words = min(_ANCHOR_WORDS, window)
    min_hashes = splitmix64(ngram_hashes(words.hashes(), anchor_words)).view(np.int64)
    for _ in range(window - anchor_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    counts = np.maximum(words.counts - window + 1, 0)
    rows = counts_to_segment_ids(counts)
    starts = concat_ranges(0, counts)
    anchors = min_hashes[concat_ranges(words.firsts, counts)]
    first_idx, sizes = find_runs(rows, starts // _WINDOWS_PER_POSITION_BUCKET, anchors)
    return {
        **_take_key_columns(batch, rows[first_idx]),
        "anchor": anchors[first_idx],
        "start": starts[first_idx],
        "n_windows": sizes,
    }


def _build_shard_segments(batch: pa.RecordBatch, window: int, n_shards: int) -> Columns:
    """Extract the text segments to send to each shard, merging overlapping runs of windows."""
    (starts, n_windows, partition_keys, is_salted), counts = from_struct_list_array(
        batch["routes"]
    )
    rows = counts_to_segment_ids(counts)
    shards = partition_keys % n_shards
    first_idx, ends = merge_intervals(
        (rows * n_shards + shards) * 2 + is_salted,
        starts,
        starts + n_windows + window - 1,
    )
    rows = rows[first_idx]
    shards = shards[first_idx]
    starts = starts[first_idx]
    words = Words(batch["text"])
    text = words.joined(
        concat_ranges(words.firsts[rows] + starts, ends - starts), ends - starts
    )
    return {
        **_take_key_columns(batch, rows),
        "shard": shards,
        "start": starts,
        "is_spread": is_salted[first_idx],
        "text": text,
    }


def _search_shard(shard: pa.Table, window: int) -> Columns:
    """Find spans repeated from earlier documents in the shard, plus unresolved salted windows with their ``text``."""
    segments = shard["text"].combine_chunks().dictionary_encode()
    doc_ids = shard["doc_id"].to_numpy()
    words = Words(segments.dictionary)
    segment_ids = segments.indices.to_numpy()
    min_doc_ids = np.full(len(words.counts), doc_ids.max())
    np.minimum.at(min_doc_ids, segment_ids, doc_ids)

    # Index and search each distinct segment once, for its earliest document. Later occurrences are full duplicates.
    counts = words.counts - window + 1
    rows = counts_to_segment_ids(counts[segment_ids])
    starts = concat_ranges(0, counts[segment_ids])
    is_repeated = _flag_repeated_windows(words, min_doc_ids, window)[
        counts_to_starts(counts)[segment_ids][rows] + starts
    ]
    is_repeated |= (doc_ids > min_doc_ids[segment_ids])[rows]

    first_idx, ends = merge_intervals(
        rows[is_repeated], starts[is_repeated], starts[is_repeated] + window
    )
    unresolved = np.flatnonzero(~is_repeated & shard["is_spread"].to_numpy()[rows])
    lengths = np.full(len(unresolved), window)
    word_offsets = words.firsts[segment_ids[rows[unresolved]]] + starts[unresolved]
    unresolved_texts = words.joined(concat_ranges(word_offsets, lengths), lengths)
    output_idx = np.concatenate([np.flatnonzero(is_repeated)[first_idx], unresolved])
    segment_offsets = shard["start"].to_numpy()[rows[output_idx]]
    return {
        **_take_key_columns(shard, rows[output_idx]),
        "start": segment_offsets + starts[output_idx],
        "end": segment_offsets + np.concatenate([ends, starts[unresolved] + window]),
        "text": pa.concat_arrays(
            [pa.nulls(len(first_idx), pa.string()), unresolved_texts]
        ),
    }


def _flag_repeated_windows(
    words: Words, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over all segments' windows, marking those that also occur in an earlier document's segment."""
    # Terminate each segment with the separator 0, which shifts the offsets of later segments.
    stream = np.insert(
        words.strings().dictionary_encode().indices.to_numpy() + 1,
        counts_to_offsets(words.counts)[1:],
        0,
    )
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    index = FmIndex(
        stream, np.repeat(doc_ranks, words.counts + 1), depth=window + _STRIDES[0] - 1
    )

    counts = words.counts - window + 1
    rows = counts_to_segment_ids(counts)
    starts = concat_ranges(0, counts)
    windows_after = counts[rows] - 1 - starts
    is_repeated, is_new = np.zeros((2, len(rows)), bool)
    for stride in _STRIDES:
        pending = np.flatnonzero((windows_after % stride == 0) & ~is_repeated & ~is_new)
        for batch in np.array_split(pending, len(pending) // _SEARCH_BATCH_SIZE + 1):
            row, start = rows[batch], starts[batch]
            ends = words.firsts[row] + row + start + window
            limits = window + np.minimum(start, stride - 1)
            excess = (
                index.matching_statistics(stream, ends, limits, doc_ranks[row]) - window
            )
            # A longer match also covers preceding windows. A shorter one rules out later windows containing the mismatch.
            n_repeated = np.maximum(excess + 1, 0)
            n_new = np.clip(-excess, 0, windows_after[batch] + 1)
            is_repeated[concat_ranges(batch - n_repeated + 1, n_repeated)] = is_new[
                concat_ranges(batch, n_new)
            ] = True
    return is_repeated


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = Words(texts)
    (starts, ends), counts = from_struct_list_array(spans)
    rows = counts_to_segment_ids(counts)
    first_idx, ends = merge_intervals(rows, starts, ends)
    rows = rows[first_idx]
    starts = starts[first_idx].astype(np.int64)
    counts = np.bincount(rows, minlength=len(texts))
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(words.firsts[rows] + starts, ends - starts)] = False
    n_removed = segment_sums(ends - starts, counts)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": to_struct_list_array(counts, start=starts, end=ends),
        "text": words.joined(np.flatnonzero(keep_mask), words.counts - n_removed),
    }


def _take_key_columns(table: pa.RecordBatch | pa.Table, rows: np.ndarray) -> Columns:
    return {column: table[column].to_numpy()[rows] for column in DOCUMENT_KEY_COLUMNS}
