"""Pure-Python reference implementations of the distributed graph searches."""

from __future__ import annotations

from collections import defaultdict


def build_adjacency(memberships) -> dict[int, set[int]]:
    nodes_by_key = defaultdict(set)
    adjacency = defaultdict(set)
    for node, key in memberships:
        nodes_by_key[key].add(node)
    for node, key in memberships:
        adjacency[node] |= nodes_by_key[key] - {node}
    return adjacency


def compute_distances(source: int, adjacency) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_nearest_sources(sources, adjacency) -> list[tuple]:
    nearest_by_node = {}
    for source in sources:
        for node, hops in compute_distances(source, adjacency).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    return [(node, *nearest) for node, nearest in nearest_by_node.items()]
