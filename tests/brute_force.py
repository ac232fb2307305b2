"""Brute-force reference implementations of the graph algorithms, on lists of (src, dst) edges."""

from collections import Counter, defaultdict

import numpy as np


def endpoints(edges):
    return sorted({vertex for edge in edges for vertex in edge})


def prune(edges, rounds=None):
    for _ in range(len(edges) if rounds is None else rounds):
        source_ids = {src for src, _ in edges}
        edges = [(src, dst) for src, dst in edges if dst in source_ids]
    return edges


def ranks(edges, iterations=10, damping=0.15):
    out_degree = Counter(src for src, _ in edges)
    rank = dict.fromkeys(endpoints(edges), 1.0)
    for _ in range(iterations):
        inbound = Counter()
        for src, dst in edges:
            inbound[dst] += rank[src] / out_degree[src]
        rank = {vertex: 1 - damping + damping * inbound[vertex] for vertex in rank}
    return rank


def targets(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def sources(edges):
    return targets((dst, src) for src, dst in edges)


def neighbours(edges):
    return targets(
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    )


def distances(adjacency, start):
    """Return BFS hop counts from `start`, given an adjacency map such as `targets` returns."""
    hops, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in adjacency[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def _label_components(edges, find_component):
    components = {}
    for vertex in endpoints(edges):
        if vertex not in components:
            members = frozenset(find_component(vertex))
            components.update(dict.fromkeys(members, members))
    return components


def weak_components(edges):
    adjacency = neighbours(edges)
    return _label_components(edges, lambda vertex: distances(adjacency, vertex))


def strong_components(edges):
    successors = targets(edges)
    predecessors = sources(edges)
    return _label_components(
        edges,
        lambda v: distances(successors, v).keys() & distances(predecessors, v).keys(),
    )


def bow_tie(edges):
    core = min(
        strong_components(edges).values(),
        key=lambda component: (-len(component), min(component)),
    )
    regions = {
        "core": core,
        "in": distances(sources(edges), min(core)),
        "out": distances(targets(edges), min(core)),
        "tendril": distances(neighbours(edges), min(core)),
        "island": set(endpoints(edges)),
    }
    return {
        v: next(name for name in regions if v in regions[name])
        for v in endpoints(edges)
    }


def k_core(edges, min_degree):
    adjacency, core = neighbours(edges), set(endpoints(edges))
    while low_degree := {
        vertex for vertex in core if len(adjacency[vertex] & core) < min_degree
    }:
        core -= low_degree
    return {vertex: len(adjacency[vertex] & core) for vertex in core}


def expected_visits(edges, damping=0.85):
    """Return a matrix of expected random walk visits, indexed by [start vertex, visited vertex]."""
    vertex_index = {vertex: index for index, vertex in enumerate(endpoints(edges))}
    out_degree = Counter(src for src, _ in edges)
    transition = np.zeros((len(vertex_index), len(vertex_index)))
    for src, dst in edges:
        transition[vertex_index[src], vertex_index[dst]] += damping / out_degree[src]
    visits = np.eye(len(vertex_index))
    while transition.max() > 1e-15:
        visits = visits + visits @ transition
        transition = transition @ transition
    return visits


def converged_ranks(edges, damping=0.85):
    visits = expected_visits(edges, damping).sum(axis=0)
    return dict(zip(endpoints(edges), (1 - damping) * visits))


def area_under_roc(positives, negatives):
    score_diffs = np.subtract.outer(positives, negatives)
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def harmonic_centrality(edges):
    predecessors = sources(edges)
    return {
        v: sum(1 / d for d in distances(predecessors, v).values() if d)
        for v in endpoints(edges)
    }


def betweenness(edges):
    """Compute betweenness: if v is on a shortest s-t path, paths[s, v] * paths[v, t] use it."""
    ids, successors = endpoints(edges), targets(edges)
    vertex_index = {vertex: index for index, vertex in enumerate(ids)}
    n = len(ids)
    hops = np.full((n, n), np.nan, np.float32)
    paths = np.eye(n)
    for s, start in enumerate(ids):
        start_distances = distances(successors, start)
        for vertex, distance in start_distances.items():
            hops[s, vertex_index[vertex]] = distance or np.nan
            for neighbour in successors[vertex]:
                if start_distances[neighbour] == distance + 1:
                    paths[s, vertex_index[neighbour]] += paths[s, vertex_index[vertex]]
    centrality = {}
    for v, vertex in enumerate(ids):
        s, t = np.nonzero(hops[:, [v]] + hops[v] == hops)
        centrality[vertex] = (paths[s, v] * paths[v, t] / paths[s, t]).sum() / max(
            1, n * (n - 1)
        )
    return centrality


def cut_vertices(edges):
    """Find articulation points by removing each vertex and running BFS from its neighbours."""
    adjacency, cuts = neighbours(edges), []
    for vertex in list(adjacency):
        adjacent, adjacency[vertex], components = adjacency[vertex], set(), []
        for start in adjacent:
            if not any(start in component for component in components):
                components.append(distances(adjacency, start).keys() - {vertex})
        adjacency[vertex], sizes = adjacent, list(map(len, components))
        if len(sizes) > 1:
            cuts.append((vertex, len(sizes), sum(sizes) - max(sizes), sum(sizes) + 1))
    return Counter(cuts)
