"""Brute-force reference implementations of the graph and window algorithms."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

Edges = Sequence[tuple[int, int]]


def generate_random_edges(
    seed: int, num_vertices: int, num_edges: int
) -> list[tuple[int, int]]:
    """Generate a random multigraph that may contain duplicate edges, self-loops and cycles."""
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


def get_vertices(edges: Edges) -> list[int]:
    return sorted({vertex for edge in edges for vertex in edge})


def pagerank(
    edges: Edges,
    damping: float,
    weights: Mapping[int, float] | None = None,
    iterations: int | None = None,
) -> dict:
    """Compute PageRank by solving the linear system, or by power iteration if ``iterations`` is given."""
    ids = get_vertices(edges)
    teleport = np.array(
        [1.0 if weights is None else weights.get(vertex, 0.0) for vertex in ids]
    )
    teleport /= teleport.sum()
    transition_matrix = np.zeros((len(ids), len(ids)))
    for source, target in edges:
        transition_matrix[ids.index(target), ids.index(source)] += 1
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = teleport[:, None]
    transition_matrix /= transition_matrix.sum(axis=0)
    if iterations is None:
        scores = np.linalg.solve(
            np.eye(len(ids)) - damping * transition_matrix, (1 - damping) * teleport
        )
    else:
        scores = np.full(len(ids), 1 / len(ids))
        for _ in range(iterations):
            scores = (1 - damping) * teleport + damping * transition_matrix @ scores
    return dict(zip(ids, scores.tolist()))


def get_successors(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    return successors


def get_predecessors(edges: Edges) -> dict[int, set[int]]:
    return get_successors((target, source) for source, target in edges)


def compute_bfs_layers(
    neighbours: Mapping[int, set[int]], start_vertices: Iterable[int]
) -> list[set[int]]:
    """Return the breadth-first search layers, with ``start_vertices`` as the first layer."""
    layers, frontier, visited = [], set(start_vertices), set()
    while frontier:
        layers.append(frontier)
        visited |= frontier
        frontier = {
            neighbour for vertex in frontier for neighbour in neighbours[vertex]
        } - visited
    return layers


def find_reachable_vertices(
    neighbours: Mapping[int, set[int]], vertex: int
) -> set[int]:
    """Return the vertices reachable from ``vertex`` through one or more edges."""
    return set().union(*compute_bfs_layers(neighbours, neighbours[vertex]))


def find_cycle_members(edges: Edges) -> list[tuple[int, int, int]]:
    successors = get_successors(edges)
    predecessors = get_predecessors(edges)
    components = {
        vertex: find_reachable_vertices(successors, vertex)
        & find_reachable_vertices(predecessors, vertex)
        for vertex in get_vertices(edges)
    }
    return [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
        if component
    ]


def compute_window_stats(
    values: Sequence[float | None], position: int, window_size: int
) -> tuple[float | None, float | None]:
    """Return the mean and sample standard deviation of a centred window frame, using exact arithmetic."""
    start = position - window_size // 2
    frame = values[start : start + window_size] if start >= 0 else []
    if len(frame) < window_size or any(
        value is None or not math.isfinite(value) for value in frame
    ):
        return None, None
    if window_size == 1:
        return frame[0], None
    is_constant = max(frame) - min(frame) <= 1e-12 * max(map(abs, frame))
    return statistics.mean(frame), 0.0 if is_constant else statistics.stdev(frame)
