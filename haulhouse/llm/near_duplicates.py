"""Group near-duplicate documents using an exact Jaccard join on word shingles and connected components.

Candidate pairs come from count-vector R-trees and are verified against the shingle sets (``count_tree``).
A single tree for the whole corpus would not fit in one task and would prune poorly, so sets are first assigned
to small *blocks*, such that any two similar sets share a block:

1. Documents that share too few shingles with the rest of the corpus cannot match and become singletons.
2. Identical sets are deduplicated into one node.
3. Prefix filtering: with shingles ordered rarest first, two similar sets must share a shingle in their prefixes.
   A shingle's block is the smallest node id containing it, and each set joins the blocks of its prefix shingles.
4. Large blocks are split into *tiles*, and the block's most central set is replicated to every tile. A second pass
   compares only the sets outside the block's largest cluster against the other tiles, which avoids an all-pairs
   comparison within a cluster of near duplicates.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from haulhouse.functions import alias_columns, record
from haulhouse.llm.arrays import (
    deduplicate_segments,
    from_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
    splitmix64,
    chunk_by_size,
    segment_sums,
    to_list_array,
)
from haulhouse.llm.count_tree import is_similar, find_spanning_edges
from haulhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    pack_documents,
    packed_join_key,
)
from haulhouse.llm.storage import settle, materialize_result
from haulhouse.llm.tasks import (
    CACHE_BYTES,
    Columns,
    map_groups,
    map_slices,
    get_shuffle_partitions,
    make_text_udf,
)
from haulhouse.llm.texts import Words, ngram_hashes
from haulhouse.operators.combine import lookup_join
from haulhouse.operators.graph.contraction import connected_components

# Bytes of input text per shingle-counting task, and per batch (each batch sends one message to each such task).
_BUCKET_BYTES = 16 << 20
_MESSAGE_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A tile holds about ``tile_sets`` sets or ``tile_shingles`` shingles. These limits bound
    task size and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    tile_sets: int = 512
    tile_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and min(self.shingle_words, self.tile_sets, self.tile_shingles) > 0
        ):
            raise ValueError(
                "The percentage must lie between 1 and 100, and all sizes must be positive."
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first`` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle yields one shingle.
    Text that is null or has no words matches nothing. ``component_id`` is the smallest id in the group, and is
    null only if all its ids are null. ``is_first`` marks the row with that id, with ties broken by lowest text hash.
    """
    return materialize_result(
        lambda: _assign_components(select_keyed_texts(documents), config)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first row of each group, unchanged. Rows with the same id and text are deduplicated."""
    first_keys_df = (
        find_near_duplicate_groups(documents, config)
        .filter("is_first")
        .select(packed_join_key())
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    deduplicated_df = (
        pack_documents(documents)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    return deduplicated_df.join(first_keys_df, "key", "left_semi").select("document.*")


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text."""
    chunks = []
    for rows in chunk_by_size(pc.binary_length(texts).to_numpy(), CACHE_BYTES):
        words = Words(texts[rows], lower_ascii=True)
        # Zero-pad each text so that short texts still produce one full shingle.
        counts = words.counts
        padded_counts = words.counts + shingle_words - 1
        offsets = counts_to_offsets(padded_counts)
        hashes = np.zeros(offsets[-1], np.uint64)
        hashes[concat_ranges(offsets[:-1], counts)] = words.hashes()
        counts = np.maximum(counts - shingle_words + 1, counts > 0)
        shingles = splitmix64(
            ngram_hashes(hashes, shingle_words)[concat_ranges(offsets[:-1], counts)]
        )
        chunks.append(deduplicate_segments(shingles.view(np.int64), counts))
    shingles, sizes = map(np.concatenate, zip(*chunks))
    return shingles, sizes


def _assign_components(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    sets_df = _build_candidate_sets(texts_df, config)
    sets_by_digest = sets_df.filter(F.col("digest").isNotNull()).groupBy("digest")
    nodes_df = settle(
        sets_by_digest.agg(
            *alias_columns(
                node=F.min("node"),
                first=F.min(_document_sort_key()),
                size=F.first("n_shingles"),
                shingles=F.first("shingles"),
            )
        )
    )
    clustered_df = nodes_df.select("node", "digest", "first").join(
        _cluster_nodes(nodes_df, config), "node"
    )
    representatives_df = clustered_df.groupBy("cluster").agg(
        F.min("first").alias("first")
    )
    digest_lookup_df = lookup_join(
        clustered_df.drop("first"), representatives_df, ["cluster"]
    ).select("digest", "first")

    grouped_df = sets_df.join(digest_lookup_df, "digest")
    singletons_df = sets_df.filter(F.col("digest").isNull()).withColumn(
        "first", _document_sort_key()
    )
    is_first = F.col("first") == _document_sort_key()
    return grouped_df.unionByName(singletons_df).select(
        *DOCUMENT_KEY_COLUMNS,
        "n_shingles",
        *alias_columns(component_id="first.doc_id", is_first=is_first),
    )


def _document_sort_key() -> Column:
    return record(
        has_no_id=F.col("doc_id").isNull(), doc_id="doc_id", text_hash="text_hash"
    )


def _build_candidate_sets(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's unique ``node`` id and ``n_shingles``, plus ``shingles`` and ``digest`` for candidates."""

    def compute_set_columns(batch: pa.Array, n_shared: pa.Array) -> Columns:
        shingles, sizes = build_shingle_sets(batch, config.shingle_words)
        is_candidate = (sizes > 0) & (
            100 * n_shared.fill_null(0).to_numpy() >= config.percent * sizes
        )
        shingles, candidate_sizes = (
            shingles[np.repeat(is_candidate, sizes)],
            sizes * is_candidate,
        )
        bounds = pairwise(counts_to_offsets(candidate_sizes).tolist())
        digests = [
            xxh3_128_digest(shingles[start:end]) if end > start else None
            for start, end in bounds
        ]
        return {
            "n_shingles": sizes,
            "digest": digests,
            "shingles": to_list_array(shingles, candidate_sizes),
        }

    # Rows with the same id are counted together, which can only overestimate their shared shingles.
    keyed_df = texts_df.withColumn("owner", F.coalesce("doc_id", "text_hash"))
    shared_counts_df = _estimate_shared_shingles(
        keyed_df.select("owner", "text"), config.shingle_words
    )
    # Almost every document has a count, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined_df = keyed_df.join(shared_counts_df.hint("shuffle_hash"), "owner", "left")
    set_struct = make_text_udf(
        compute_set_columns, "n_shingles long, digest binary, shingles array<long>"
    )("text", "n_shared")
    sets_df = joined_df.select(*DOCUMENT_KEY_COLUMNS, set_struct.alias("set")).select(
        *DOCUMENT_KEY_COLUMNS, "set.*"
    )
    return settle(sets_df.withColumn("node", F.monotonically_increasing_id()))


def _estimate_shared_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``n_shared``, an upper bound on how many of each ``owner``'s shingles also occur in another row.

    This is the only step that shuffles every shingle. It sends 32 bits of each hash, packed into arrays. The
    bucket id encodes more hash bits as the corpus grows, so collisions stay rare.
    """
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // _BUCKET_BYTES + 1, get_shuffle_partitions(texts_df.sparkSession)
    )
    messages_df = map_slices(
        texts_df,
        partial(
            map,
            partial(_pack_shingles, shingle_words=shingle_words, n_buckets=n_buckets),
        ),
        "bucket int, owners array<long>, n_known array<int>, n_single array<int>, single array<int>, known array<int>",
        _MESSAGE_BYTES,
    )
    count_shared = partial(_count_shared_in_bucket, n_buckets=n_buckets)
    partial_counts_df = map_groups(
        messages_df,
        ["bucket"],
        count_shared,
        "bucket int, owners array<long>, n_shared array<long>",
    )
    return settle(
        map_groups(
            partial_counts_df,
            ["bucket"],
            _merge_shared_counts,
            "owner long, n_shared long",
        )
    )


def _pack_shingles(
    batch: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> Columns:
    """Pack a batch's shingles into one message per bucket.

    Shingles repeated within the batch are already ``known`` to be shared, and are sent only once.
    """
    shingles, sizes = build_shingle_sets(batch["text"], shingle_words)
    hash_order = np.argsort(shingles)
    run_starts, run_lengths = find_runs(shingles[hash_order])
    is_known_shared = np.empty(len(shingles), bool)
    is_known_shared[hash_order] = np.repeat(run_lengths > 1, run_lengths)
    known_shared = shingles[hash_order[run_starts[run_lengths > 1]]]

    def assign_buckets(values: np.ndarray) -> np.ndarray:
        """Range-partition values into buckets, so sorted values are also sorted by bucket."""
        return (((values >> 33) + (1 << 30)) * n_buckets >> 31).astype(
            np.min_scalar_type(n_buckets)
        )

    # Counts of known shared shingles can go to any bucket. Salt them to avoid skew from heavily duplicated texts.
    row_ids = counts_to_segment_ids(sizes)
    salted_keys = splitmix64(
        splitmix64(batch["owner"].to_numpy().view(np.uint64))
        + np.arange(len(sizes), dtype=np.uint64)
    )
    buckets = assign_buckets(
        np.where(is_known_shared, salted_keys.view(np.int64)[row_ids], shingles)
    )
    bucket_order = np.argsort(buckets, kind="stable")
    buckets = buckets[bucket_order]
    row_ids = row_ids[bucket_order]
    is_known_shared = is_known_shared[bucket_order]
    entry_starts, entry_sizes = find_runs(buckets, row_ids)
    used_buckets = np.union1d(buckets[entry_starts], assign_buckets(known_shared))
    n_known = segment_sums(is_known_shared, entry_sizes)

    def group_by_bucket(
        values: np.ndarray | pa.Array, sorted_buckets: np.ndarray
    ) -> pa.ListArray:
        return to_list_array(
            values,
            np.diff(np.searchsorted(sorted_buckets, used_buckets), append=len(values)),
        )

    return {
        "bucket": used_buckets,
        "owners": group_by_bucket(
            batch["owner"].take(row_ids[entry_starts]), buckets[entry_starts]
        ),
        "n_known": group_by_bucket(n_known.astype(np.int32), buckets[entry_starts]),
        "n_single": group_by_bucket(
            (entry_sizes - n_known).astype(np.int32), buckets[entry_starts]
        ),
        "single": group_by_bucket(
            shingles[bucket_order[~is_known_shared]].astype(np.int32),
            buckets[~is_known_shared],
        ),
        "known": group_by_bucket(
            known_shared.astype(np.int32), assign_buckets(known_shared)
        ),
    }


def _count_shared_in_bucket(bucket: pa.Table, n_buckets: int) -> Columns:
    """Count each owner's shared shingles in this bucket, and repack the counts into one message per owner bucket."""
    owners, n_known, n_single, single_shingles, known_shared = (
        from_list_array(bucket[column])[0]
        for column in ("owners", "n_known", "n_single", "single", "known")
    )
    # A single sort on shingle << 32 | entry makes equal shingles adjacent. Known shared ones use a sentinel entry.
    packed_entries = np.concatenate([single_shingles, known_shared]).astype(
        np.int64
    ) << 32 | counts_to_segment_ids(np.append(n_single, len(known_shared)))
    packed_entries.sort()
    equals_next = np.append(np.diff(packed_entries >> 32) == 0, False)
    shared_entry_ids = (
        packed_entries[equals_next | np.roll(equals_next, 1)] & 0xFFFFFFFF
    )
    n_shared = (
        n_known + np.bincount(shared_entry_ids, minlength=len(owners))[: len(owners)]
    )

    owners, n_shared = _sum_by_owner(owners[n_shared > 0], n_shared[n_shared > 0])
    buckets = (splitmix64(owners.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    bucket_order = np.argsort(buckets, kind="stable")
    run_starts, run_lengths = find_runs(buckets[bucket_order])
    partial_counts = {
        "owners": to_list_array(owners[bucket_order], run_lengths),
        "n_shared": to_list_array(n_shared[bucket_order], run_lengths),
    }
    return {"bucket": buckets[bucket_order[run_starts]], **partial_counts}


def _merge_shared_counts(bucket: pa.Table) -> Columns:
    return dict(
        zip(
            ("owner", "n_shared"),
            _sum_by_owner(
                from_list_array(bucket["owners"])[0],
                from_list_array(bucket["n_shared"])[0],
            ),
        )
    )


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_owners, owner_indices = np.unique(owners, return_inverse=True)
    return unique_owners, np.bincount(owner_indices, counts).astype(np.int64)


def _cluster_nodes(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to a ``cluster``, its connected component in the similarity graph."""
    members_df = _get_block_members(nodes_df, config)
    assigned_tile = F.array(_tile_id(F.col("n_tiles")))
    tiles = F.when(
        F.col("node") == F.col("center"), F.sequence(F.lit(0), F.col("n_tiles") - 1)
    ).otherwise(assigned_tile)
    tiled_df = members_df.select(
        "block", "node", F.col("node").alias("label"), F.explode(tiles).alias("tile")
    )
    clusters_df = connected_components(
        nodes_df.select("node"), _build_similarity_edges(tiled_df, nodes_df, config)
    )

    tile_pairs_df = _assign_tile_pairs(
        members_df.filter(F.col("n_tiles") > 1).join(clusters_df, "node")
    )
    cross_tile_edges_df = _build_similarity_edges(tile_pairs_df, nodes_df, config)
    if cross_tile_edges_df.isEmpty():
        return clusters_df
    merged_df = connected_components(
        clusters_df.select(F.col("cluster").alias("node")).distinct(),
        cross_tile_edges_df,
    )
    return (
        clusters_df.toDF("node", "label")
        .join(merged_df.toDF("label", "cluster"), "label")
        .drop("label")
    )


def _get_block_members(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``block``'s nodes with their ``load`` (in tiles), and the block's ``n_tiles`` and ``center``."""
    shingles_df = nodes_df.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        *alias_columns(
            holders=F.count("*"), block=F.min("node"), smallest=F.min("size")
        )
    )
    shared_df = shingles_df.join(
        settle(shingle_stats_df.filter(F.col("holders") > 1)), "shingle"
    )

    # Prefix filter: the overlap of two sets is limited to their first shared shingle and the shingles after it.
    # Order is arbitrary among shingles with the same frequency (holders) and block, so aggregate them into one row.
    shingle_groups_df = shared_df.groupBy("node", "size", "holders", "block").agg(
        *alias_columns(n=F.count("*"), smallest=F.min("smallest"))
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "block")
    max_overlap, size = F.col("left"), F.col("size")
    prefix_df = shingle_groups_df.withColumn(
        "left", F.sum("n").over(frequency_window)
    ).filter(
        is_similar(
            max_overlap, size, F.greatest("smallest", max_overlap), config.percent
        )
    )
    load = F.least(
        F.greatest(size / config.tile_shingles, F.lit(1 / config.tile_sets)), F.lit(0.5)
    )
    # Decimal sums are order-independent, so a retried task computes the same number of tiles.
    aggregations = alias_columns(
        load=F.max(load).cast("decimal(12,10)"), centrality=F.max(max_overlap / size)
    )
    members_df = settle(prefix_df.groupBy("node", "block").agg(*aggregations))

    center = F.max(F.struct("centrality", "node"))["node"]
    blocks_df = members_df.groupBy("block").agg(
        *alias_columns(n=F.count("*"), n_tiles=_n_tiles(F.sum("load")), center=center)
    )
    return settle(lookup_join(members_df, blocks_df.filter(F.col("n") > 1), ["block"]))


def _assign_tile_pairs(members_df: DataFrame) -> DataFrame:
    """Assign tile pairs so that any two members of a block are compared, unless both are in its largest cluster."""
    cluster_sizes_df = members_df.groupBy("block", "cluster").agg(
        F.sum("load").alias("load"), F.count("*").alias("n")
    )
    largest_cluster = F.max(F.struct("n", "cluster", "load"))
    blocks_df = cluster_sizes_df.groupBy("block").agg(
        *alias_columns(
            largest=largest_cluster, load=F.sum("load"), n_clusters=F.count("*")
        )
    )
    tile_counts_df = blocks_df.filter(F.col("n_clusters") > 1).select(
        "block",
        *alias_columns(
            main="largest.cluster",
            main_tiles=_n_tiles(F.col("largest.load")),
            other_tiles=_n_tiles(F.col("load") - F.col("largest.load")),
        ),
    )
    in_main_cluster = F.col("cluster") == F.col("main")
    main_tiles = F.col("main_tiles")
    other_tiles = F.col("other_tiles")
    assigned_tile = F.when(
        in_main_cluster, other_tiles + _tile_id(main_tiles)
    ).otherwise(_tile_id(other_tiles))
    n_pairs = F.when(in_main_cluster, other_tiles).otherwise(other_tiles + main_tiles)
    tile_pairs = F.transform(
        F.sequence(F.lit(0), n_pairs - 1),
        lambda paired_tile: F.sort_array(F.array(assigned_tile, paired_tile)),
    )
    joined_df = members_df.join(settle(tile_counts_df), "block")
    return joined_df.select(
        "block",
        "node",
        F.col("cluster").alias("label"),
        F.explode(tile_pairs).alias("tile"),
    )


def _n_tiles(load: Column) -> Column:
    return F.ceil(load).cast("long")


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("block", "node"), n_tiles)


def _build_similarity_edges(
    tiled_df: DataFrame, nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return spanning edges (``src``, ``dst``) between labels that connect all similar sets within each tile."""

    def find_tile_edges(tile: pa.Table) -> Columns:
        edges = find_spanning_edges(
            *from_list_array(tile["shingles"]), tile["label"].to_numpy(), config.percent
        )
        return dict(
            zip(("src", "dst"), np.array(list(edges), np.int64).reshape(-1, 2).T)
        )

    with_shingles_df = tiled_df.join(nodes_df.select("node", "shingles"), "node")
    return settle(
        map_groups(
            with_shingles_df, ["block", "tile"], find_tile_edges, "src long, dst long"
        )
    )
