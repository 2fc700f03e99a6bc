"""Order groups of directed edges that form a single path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.functions.amounts import zero_if_null
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import IterationStore, materialize


def order_chains(edges: DataFrame, group_col: str) -> DataFrame:
    """Add a 1-based ``position`` and cumulative ``total_length`` to edges with ``src``, ``dst`` and ``length``.

    Both are null unless all edges in the group form one simple path. Each edge finds the start of its
    path by pointer jumping, so a path of n edges takes log n joins and is never held in one task.
    Single-edge groups, usually the majority, skip this step.
    """
    edges = materialize(edges)
    group_sizes = materialize(
        edges.groupBy(group_col)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    is_path = F.col("src") != F.col("dst")
    single_edge_groups = edges.join(group_sizes, group_col, "left_anti").select(
        *edges.columns,
        F.when(is_path, 1).alias("position"),
        F.when(is_path, F.col("length").cast("long")).alias("total_length"),
    )
    multi_edge_groups = materialize(edges.join(group_sizes, group_col))
    ranked = multi_edge_groups.join(
        _rank_paths(multi_edge_groups, group_col), [group_col, "dst"], "left"
    )
    return single_edge_groups.unionByName(ranked.select(*single_edge_groups.columns))


def _rank_paths(edges: DataFrame, group_col: str) -> DataFrame:
    """Compute ``position`` and ``total_length`` per group and ``dst``, for groups that form a simple path."""
    store = IterationStore(edges.sparkSession)
    segments = store.save(
        "stretches",
        lookup_join(edges, _path_starts(edges, group_col), [group_col]).select(
            group_col,
            "size",
            "start",
            "src",
            "dst",
            *alias_columns(
                position=F.lit(1), total_length=F.col("length").cast("long")
            ),
        ),
    )
    max_group_size = segments.agg(F.max("size")).first()[0] or 1
    for _ in range((max_group_size - 1).bit_length()):
        predecessors = segments.select(
            group_col,
            *alias_columns(
                src="dst", earlier=F.struct("src", "position", "total_length")
            ),
        )
        segments = store.save(
            "stretches",
            segments.join(predecessors, [group_col, "src"], "left")
            .withColumns(
                {
                    "src": F.coalesce("earlier.src", "src"),
                    "position": F.col("position") + zero_if_null("earlier.position"),
                    "total_length": F.col("total_length")
                    + zero_if_null("earlier.total_length"),
                }
            )
            .drop("earlier"),
        )

    # Exclude groups with a disconnected cycle, where no segment from the start node covers every edge.
    complete_paths = segments.filter(
        (F.col("src") == F.col("start")) & (F.col("position") == F.col("size"))
    )
    return store.finish(
        segments.join(complete_paths.select(group_col), group_col).select(
            group_col, "dst", "position", "total_length"
        )
    )


def _path_starts(edges: DataFrame, group_col: str) -> DataFrame:
    """Find the ``start`` of each group with in- and out-degrees of at most 1 and exactly one node of in-degree 0."""
    endpoints = F.array(
        record(node="src", enters=F.lit(False)), record(node="dst", enters=F.lit(True))
    )
    is_start = F.col("entries") == 0
    return (
        edges.select(group_col, F.inline(endpoints))
        .groupBy(group_col, "node")
        .agg(
            F.count_if("enters").alias("entries"),
            F.count_if(~F.col("enters")).alias("exits"),
        )
        .groupBy(group_col)
        .agg(
            F.min(F.when(is_start, F.col("node"))).alias("start"),
            (
                (F.max(F.greatest("entries", "exits")) == 1)
                & (F.count_if(is_start) == 1)
            ).alias("is_simple"),
        )
        .filter("is_simple")
    )
