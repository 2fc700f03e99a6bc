from itertools import combinations, pairwise
from random import Random

import pytest

from haulhouse.operators.graph import pagerank as pagerank_module
from haulhouse.operators.graph.chains import order_chains
from haulhouse.operators.graph.contraction import (
    detect_communities,
    connected_components,
)
from haulhouse.operators.graph.pagerank import pagerank
from haulhouse.operators.graph.shortest_paths import nearest_sources
from haulhouse.sources.scratch import IterationStore
from tests.support import graphs
from tests.support.compare import assert_same_rows, rows


def make_nodes_df(spark, num_nodes: int):
    return spark.range(num_nodes).toDF("node")


def groups(clusters: dict) -> set[frozenset]:
    return {
        frozenset(node for node in clusters if clusters[node] == cluster)
        for cluster in set(clusters.values())
    }


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(300)),
        *((300, leaf) for leaf in range(301, 400)),
        (400, 400),
        (402, 403),
        (403, 402),
    ]
    components = connected_components(
        make_nodes_df(spark, 405), spark.createDataFrame(edges, "src long, dst long")
    )
    assert groups(dict(rows(components))) == groups(
        graphs.reference_connected_components(list(range(405)), edges)
    )


def test_detect_communities_groups_nodes_by_edge_weight(spark):
    cliques = [range(0, 5), range(5, 10), range(10, 15)]
    edges = [(a, b, 10) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 5, 3),
        (6, 10, 3),
        (11, 1, 3),
    ]
    communities = detect_communities(
        make_nodes_df(spark, 16),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
    )
    assert groups(dict(rows(communities))) == {
        *map(frozenset, cliques),
        frozenset([15]),
    }


def test_detect_communities_converges_quickly_on_path_with_increasing_weights(
    spark, monkeypatch
):
    saved_names = []
    original_save = IterationStore.save
    monkeypatch.setattr(
        IterationStore,
        "save",
        lambda self, name, table: saved_names.append(name)
        or original_save(self, name, table),
    )
    path_edges = spark.range(999, numPartitions=1).selectExpr(
        "id AS src", "id + 1 AS dst", "1000 + id AS weight"
    )
    communities = groups(
        dict(rows(detect_communities(make_nodes_df(spark, 1000), path_edges)))
    )
    assert saved_names.count("graph") <= 25
    assert 10 < len(communities) < 60 and all(
        max(nodes) - min(nodes) < len(nodes) for nodes in communities
    )


def shortest_paths(spark, edges: list[tuple], sources: list[tuple]) -> dict:
    paths = nearest_sources(
        spark.createDataFrame(edges, "src int, dst int, length int"),
        spark.createDataFrame(sources, "node int, source string"),
    )
    return {node: tuple(best_path) for node, *best_path in rows(paths)}


def test_shortest_paths_break_ties_by_smallest_source_then_fewest_hops(spark):
    rng = Random(1)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randint(1, 3)) for _ in range(150)
    ]
    sources = [(0, "b"), (0, "c"), (1, "a"), (99, "alone")]
    assert shortest_paths(spark, edges, sources) == graphs.dijkstra(edges, sources)


def test_shortest_paths_prefer_many_hops_over_longer_direct_edge(spark):
    path_edges = [(a, b, 2) for a, b in pairwise(range(200))] + [
        (b, a, 3) for a, b in pairwise(range(100))
    ]
    edges = [
        *path_edges,
        (0, 199, 399),
        (120, 122, 4),
        (150, 150, 1),
        (60, 500, 2**31 - 1),
    ]
    assert shortest_paths(spark, edges, [(0, "a")]) == graphs.dijkstra(
        edges, [(0, "a")]
    )


def run_pagerank(spark, num_nodes: int, edges: list[tuple], **options) -> dict:
    weighted_edges = spark.createDataFrame(edges, "src long, dst long, weight long")
    return dict(
        rows(pagerank(make_nodes_df(spark, num_nodes), weighted_edges, **options))
    )


def test_pagerank_with_cycles_self_loops_parallel_edges_and_dangling_nodes(spark):
    rng = Random(2)
    edges = [
        (rng.randrange(12), rng.randrange(20), rng.randint(1, 50)) for _ in range(30)
    ]
    edges += [(0, 20, 5), (0, 20, 5), (20, 21, 1), (21, 20, 1), (22, 22, 9)]
    assert run_pagerank(spark, 25, edges) == pytest.approx(
        graphs.exact_pagerank(list(range(25)), edges), rel=1e-7
    )


def test_pagerank_still_converges_when_extrapolation_stalls(spark, monkeypatch):
    monkeypatch.setattr(pagerank_module, "_least_residual_weights", lambda terms: None)
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 1)]
    expected = graphs.exact_pagerank([0, 1, 2, 3], edges, damping=0.4)
    assert run_pagerank(spark, 4, edges, damping=0.4) == pytest.approx(
        expected, rel=1e-7
    )


def test_order_chains_orders_only_groups_forming_one_simple_path(cluster_like):
    valid_chains = {
        "one leg": [(1, 2)],
        "long": list(pairwise(Random(3).sample(range(100), 19))),
    }
    invalid_chains = {
        "circular": [(1, 1)],
        "round trip": [(1, 2), (2, 1)],
        "branch": [(1, 2), (1, 3)],
        "parallel": [(1, 2), (1, 2)],
        "gap": [(1, 2), (3, 4)],
        "lasso": [(1, 2), (2, 3), (3, 2)],
        "path beside a cycle": [(1, 2), (2, 3), (7, 8), (8, 7)],
        "path beside a loop": [(1, 2), (7, 7)],
    }
    edge_rows = [
        (name, a, b, 10)
        for name, edges in (valid_chains | invalid_chains).items()
        for a, b in edges
    ]
    assert_same_rows(
        order_chains(
            cluster_like.createDataFrame(
                edge_rows, "name string, src int, dst int, length int"
            ),
            "name",
        ),
        [
            (name, a, b, 10, n, 10 * n)
            for name, edges in valid_chains.items()
            for n, (a, b) in enumerate(edges, 1)
        ]
        + [
            (name, a, b, 10, None, None)
            for name, edges in invalid_chains.items()
            for a, b in edges
        ],
    )
