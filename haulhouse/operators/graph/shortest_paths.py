"""Multi-source shortest paths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import record
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import IterationStore

_HOPS_PER_CHECKPOINT = 4

# If the search has not converged after this many checkpoints, the graph has long chains, so add shortcut edges.
_CHECKPOINTS_BEFORE_SHORTCUTS = 6

# Contracting a node adds one shortcut per pair of incoming and outgoing edges.
_MAX_CONTRACTION_DEGREE = 6


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` for each reachable ``node``, with the path's ``distance`` and number of ``legs``.

    ``edges`` are directed from ``src`` to ``dst`` and have a positive integer ``length``. ``sources`` maps each
    ``source`` to a ``node``. Ties are broken by smallest source, then by fewest legs.

    Uses Bellman-Ford, relaxing only the edges out of the *frontier* (the nodes whose path just improved). It runs
    until convergence, with no limit on path length.
    """
    store = IterationStore(edges.sparkSession)
    zero = F.lit(0).cast("long")
    direct_edges = edges.select(
        "src", "dst", F.col("length").cast("long"), F.lit(1).alias("legs")
    )
    contracted_edges = store.save("skeleton", _deduplicate_edges(direct_edges))
    search_edges = store.save("roads", contracted_edges)
    best_paths = store.save(
        "reached",
        _select_best_candidates(
            sources.select(
                "node", _path_candidate(zero, F.col("source"), F.lit(0), F.lit(True))
            )
        ),
    )

    for checkpoint in count(1):
        best_paths = store.save(
            "reached", advance_frontier(best_paths, search_edges, _HOPS_PER_CHECKPOINT)
        )
        if best_paths.filter("best.is_new").isEmpty():
            return store.finish(
                best_paths.select("node", "best.distance", "best.source", "best.legs")
            )
        if checkpoint >= _CHECKPOINTS_BEFORE_SHORTCUTS:
            contracted_edges = store.save(
                "skeleton", _contract_low_degree_nodes(contracted_edges, checkpoint)
            )
            search_edges = store.save(
                "roads", _deduplicate_edges(search_edges.union(contracted_edges))
            )


def advance_frontier(best_paths: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Advance the frontier by ``hops`` hops and return the ``best`` path found for each ``node``.

    Each hop relaxes only the frontier's outgoing edges and keeps only the candidates that improve on ``best_paths``.
    The improvements are merged in once, after the last hop.
    """
    best = F.col("best")
    candidate = _path_candidate(
        best["distance"] + F.col("length"),
        best["source"],
        best["legs"] + F.col("legs"),
        F.lit(True),
    )
    frontier = best_paths.filter("best.is_new")
    expanded = best_paths.filter(~best["is_new"])
    for _ in range(hops):
        expanded = expanded.union(
            frontier.withColumn("best", best.withField("is_new", F.lit(False)))
        )
        candidates = _select_best_candidates(
            lookup_join(edges, frontier.toDF("src", "best"), ["src"]).select(
                F.col("dst").alias("node"), candidate
            )
        )
        joined = candidates.join(best_paths.toDF("node", "standing"), "node", "left")
        frontier = joined.filter(
            F.isnull("standing") | (best < F.col("standing"))
        ).drop("standing")
    return _select_best_candidates(expanded.union(frontier))


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("best").alias("best"))


def _path_candidate(
    distance: Column, source: Column, legs: Column, is_new: Column
) -> Column:
    """Build a path struct that sorts best first. On a tie, the existing path sorts before the new one."""
    return record(distance=distance, source=source, legs=legs, is_new=is_new).alias(
        "best"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate parallel edges, keeping the shortest."""
    shortest = edges.groupBy("src", "dst").agg(
        F.min(F.struct("length", "legs")).alias("cost")
    )
    return shortest.select("src", "dst", "cost.*")


def _contract_low_degree_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Replace some low-degree nodes with shortcut edges, preserving distances between the remaining nodes.

    A node is contracted only if its seeded hash is lower than every neighbour's, so adjacent nodes are never
    contracted together. Each call shortens every chain by about a third.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    contracted_nodes = (
        edges.select("src", "dst")
        .union(edges.select("dst", "src"))
        .groupBy(F.col("src").alias("via"))
        .agg(F.count("*").alias("edges"), F.min(hash_node("dst")).alias("rival"))
        .filter(
            (F.col("edges") <= _MAX_CONTRACTION_DEGREE)
            & (hash_node("via") < F.col("rival"))
        )
        .select("via")
    )
    incoming_edges = lookup_join(
        edges.toDF("src", "via", "length_in", "legs_in"), contracted_nodes, ["via"]
    )
    shortcuts = (
        incoming_edges.join(edges.withColumnRenamed("src", "via"), "via")
        .filter(F.col("src") != F.col("dst"))
        .select(
            "src",
            "dst",
            F.col("length_in") + F.col("length"),
            F.col("legs_in") + F.col("legs"),
        )
    )
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, contracted_nodes.toDF(endpoint), [endpoint], "left_anti"
        )
    return _deduplicate_edges(edges.union(shortcuts))
