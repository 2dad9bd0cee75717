"""Single-machine reference implementations for validating the distributed graph algorithms."""

import heapq
from collections import Counter, defaultdict

import numpy as np


def group_by_key(rows) -> dict:
    """Group rows by their first value, collecting the remaining values as tuples."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def pagerank(edges, damping=0.85) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def components(edges) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    members = {}
    for source, target, *_ in edges:
        if target not in members.setdefault(source, {source}):
            merged = members[source] | members.get(target, {target})
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def shortest_paths(edges, start) -> dict:
    """Return ``(cost, hops)`` for each node reachable from ``start`` using Dijkstra's algorithm."""
    adjacency = group_by_key(edges)
    distances = {}
    queue = [(0, 0, start)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = (cost, hops)
            for target, weight in adjacency[node]:
                heapq.heappush(queue, (cost + weight, hops + 1, target))
    return distances


def modularity(edges, community: dict) -> float:
    total_volume = 2 * sum(weight for _, _, weight in edges)
    volumes, internal_weight = Counter(), 0
    for source, target, weight in edges:
        volumes[community[source]] += weight
        volumes[community[target]] += weight
        internal_weight += 2 * weight * (community[source] == community[target])
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def best_modularity_gain(edges, community: dict) -> float:
    """Return the largest modularity gain from moving one node or merging two communities."""
    index = {node: i for i, node in enumerate(community)}
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))
    np.fill_diagonal(modularity_matrix, 0)
    labels = np.unique(list(community.values()), return_inverse=True)[1]
    membership = np.eye(labels.max() + 1)[labels]
    affinities = modularity_matrix @ membership
    merge_gains = membership.T @ affinities
    np.fill_diagonal(merge_gains, 0)
    move_gains = affinities - (affinities * membership).sum(axis=1, keepdims=True)
    return 2 * max(move_gains.max(), merge_gains.max())
