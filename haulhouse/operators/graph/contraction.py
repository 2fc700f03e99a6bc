"""Connected components and community detection by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import IterationStore, materialize, releasing_scratch

_ROUNDS_PER_RELABELLING = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component as ``cluster``, treating ``src``-``dst`` edges as undirected.

    Each iteration rehashes the nodes and merges every node into the one with the lowest hash within two
    hops. This removes a roughly constant fraction of nodes, so the iteration count is logarithmic even on a
    long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def select_min_hash_merges(graph: DataFrame, iteration: int) -> DataFrame:
        src_priority, dst_priority = (
            record(draw=F.xxhash64(F.lit(iteration), endpoint), node=endpoint)
            for endpoint in ("src", "dst")
        )
        one_hop_min = graph.groupBy("dst").agg(
            F.min(F.least(src_priority, dst_priority)).alias("winner")
        )
        two_hop_min = (
            lookup_join(graph, one_hop_min, ["dst"])
            .groupBy("src")
            .agg(F.min("winner")["node"])
        )
        return two_hop_min.toDF("node", "cluster")

    return _merge_nodes(
        nodes,
        edges.withColumn("weight", F.lit(1)),
        select_min_hash_merges,
        keep_loops=False,
    )


def detect_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign each ``node`` a ``cluster`` by greedy modularity optimization over ``src``-``dst`` edges with a ``weight``.

    Clusters merge as long as the modularity gain is positive, that is, while the weight between them exceeds
    the weight expected from their volumes. A ``resolution`` above 1 produces smaller clusters.

    In each iteration, every cluster proposes merging into its highest-gain neighbour, and is accepted if that target
    does not move. A random half of the targets is pinned, so a steady fraction of proposals succeeds, even on a chain.
    """
    total_volume = 2 * (edges.agg(F.sum("weight")).first()[0] or 1)

    def select_max_gain_merges(graph: DataFrame, iteration: int) -> DataFrame:
        volumes = graph.groupBy("src").agg(
            F.sum("weight").cast("double").alias("src_volume")
        )
        gain = (
            F.col("weight")
            - F.col("src_volume") * F.col("dst_volume") * resolution / total_volume
        )
        src_size, dst_size = (
            record(volume=f"{endpoint}_volume", node=endpoint)
            for endpoint in ("src", "dst")
        )
        proposals = materialize(
            lookup_join(
                lookup_join(graph, volumes, ["src"]),
                volumes.toDF("dst", "dst_volume"),
                ["dst"],
            )
            .filter((F.col("src") != F.col("dst")) & (gain > 0))
            .groupBy("src")
            .agg(
                F.max(
                    F.struct(gain, "dst", (src_size < dst_size).alias("is_larger"))
                ).alias("partner")
            )
            .select(
                *alias_columns(
                    node="src",
                    cluster="partner.dst",
                    partner_is_larger="partner.is_larger",
                )
            )
        )
        # For mutual proposals, drop the larger cluster's. This breaks all cycles, so every iteration makes progress.
        reversed_proposals = proposals.filter("partner_is_larger").select(
            *alias_columns(node="cluster", cluster="node")
        )
        acyclic_proposals = proposals.join(
            reversed_proposals, ["node", "cluster"], "left_anti"
        ).select("node", "cluster")
        targets = acyclic_proposals.select(F.col("cluster").alias("node")).distinct()
        candidates = acyclic_proposals.join(
            targets.filter(F.xxhash64(F.lit(iteration), "node") < 0),
            "node",
            "left_anti",
        )
        return lookup_join(
            candidates,
            candidates.select(F.col("node").alias("cluster")),
            ["cluster"],
            "left_anti",
        )

    return _merge_nodes(nodes, edges, select_max_gain_merges, keep_loops=True)


def _merge_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    select_merges: Callable[[DataFrame, int], DataFrame],
    keep_loops: bool,
) -> DataFrame:
    """Contract the graph by applying ``node``-to-``cluster`` merges until ``select_merges`` returns no rows."""

    def simplify_graph(graph: DataFrame) -> DataFrame:
        filtered_edges = (
            graph if keep_loops else graph.filter(F.col("src") != F.col("dst"))
        )
        return filtered_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))

    store = IterationStore(edges.sparkSession)
    symmetric_edges = F.array(
        record(src="src", dst="dst"), record(src="dst", dst="src")
    )
    graph = store.save(
        "graph", simplify_graph(edges.select(F.inline(symmetric_edges), "weight"))
    )
    clusters = nodes.select("node", F.col("node").alias("cluster"))
    for iteration in count():
        with releasing_scratch():
            merges = store.save(
                f"merges {iteration % _ROUNDS_PER_RELABELLING}",
                select_merges(graph, iteration),
            )
        if merges.isEmpty():
            break
        clusters = _relabel(clusters, "cluster", merges)
        if (iteration + 1) % _ROUNDS_PER_RELABELLING == 0:
            clusters = store.save("clusters", clusters)
        graph = store.save(
            "graph",
            simplify_graph(_relabel(_relabel(graph, "src", merges), "dst", merges)),
        )
    return store.finish(clusters.select("node", "cluster"))


def _relabel(df: DataFrame, label_col: str, merges: DataFrame) -> DataFrame:
    mapping = merges.select(
        F.col("node").alias(label_col), F.col("cluster").alias("_moved_to")
    )
    return (
        df.join(mapping, label_col, "left")
        .withColumn(label_col, F.coalesce("_moved_to", label_col))
        .drop("_moved_to")
    )
