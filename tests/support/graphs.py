"""In-memory reference implementations for validating the distributed graph algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

Edge = tuple[Hashable, Hashable]


def search(
    edges: Iterable[Edge], origins: Mapping[Hashable, str]
) -> dict[Hashable, tuple]:
    """Map each reachable node to (distance, smallest origin at that distance) using BFS."""
    return _breadth_first_search(_build_adjacency(edges), origins)


def reference_components(edges: Iterable[Edge]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    adjacency = _build_adjacency(edges)
    components, visited = set(), set()
    for node in list(adjacency):
        if node not in visited:
            component = frozenset(_breadth_first_search(adjacency, {node: ""}))
            components.add(component)
            visited |= component
    return components


def _build_adjacency(edges: Iterable[Edge]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def _breadth_first_search(
    adjacency: Mapping[Hashable, set], frontier: Mapping[Hashable, str]
) -> dict:
    labels, distance = {}, 0
    while frontier:
        labels |= {node: (distance, origin) for node, origin in frontier.items()}
        next_frontier = {}
        for node, origin in frontier.items():
            for neighbour in adjacency[node]:
                if neighbour not in labels:
                    next_frontier[neighbour] = min(
                        origin, next_frontier.get(neighbour, origin)
                    )
        frontier, distance = next_frontier, distance + 1
    return labels
