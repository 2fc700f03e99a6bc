"""Single-machine reference implementations for verifying the distributed graph algorithms."""

import heapq
from collections import Counter, defaultdict

import numpy as np


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, treating edges as undirected."""
    undirected_edges = [(src, dst, 0) for src, dst, *_ in edges] + [
        (dst, src, 0) for src, dst, *_ in edges
    ]
    return {
        node: source
        for node, (_, source, _) in dijkstra(
            undirected_edges, [(node, node) for node in nodes]
        ).items()
    }


def dijkstra(edges: list[tuple], sources: list[tuple]) -> dict:
    """Return the minimum (distance, source, hops) for each reachable node. ``sources`` holds (node, source) pairs."""
    out_edges, shortest_paths = defaultdict(list), {}
    for src, dst, length in edges:
        out_edges[src].append((dst, length))
    queue = sorted((0, source, 0, node) for node, source in sources)
    while queue:
        distance, source, hops, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = distance, source, hops
            for dst, length in out_edges[node]:
                heapq.heappush(queue, (distance + length, source, hops + 1, dst))
    return shortest_paths


def exact_pagerank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    n_nodes = len(nodes)
    weights = np.zeros((n_nodes, n_nodes))
    for src, dst, weight in edges:
        weights[node_index[dst], node_index[src]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n_nodes) - damping * weights / weights.sum(axis=0),
        np.full(n_nodes, (1 - damping) / n_nodes),
    )
    return dict(zip(nodes, scores))


def modularity(cluster_by_node: dict, edges: list[tuple]) -> float:
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[cluster_by_node[src]] += weight
        volumes[cluster_by_node[dst]] += weight
    intra_cluster_weight = sum(
        2 * weight
        for src, dst, weight in edges
        if cluster_by_node[src] == cluster_by_node[dst]
    )
    return intra_cluster_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
