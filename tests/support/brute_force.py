"""Naive reference implementations of the graph and similarity operators."""

from collections import deque

from tests.support.plain import group_by_key


def shortest_paths(edges: list[tuple]) -> list[tuple]:
    """Return ``(source, target, hops)`` for every pair of distinct connected nodes."""
    adjacency = group_by_key(edges, lambda edge: edge[0])
    return [
        (source, target, hops)
        for source in list(adjacency)
        for target, hops in _breadth_first_search(adjacency, source).items()
        if hops
    ]


def components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    adjacency = group_by_key(edges + [(b, a) for a, b in edges], lambda edge: edge[0])
    unvisited, result = set(adjacency), set()
    while unvisited:
        result.add(
            component := frozenset(_breadth_first_search(adjacency, unvisited.pop()))
        )
        unvisited -= component
    return result


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _breadth_first_search(adjacency: dict, source: object) -> dict:
    hops, queue = {source: 0}, deque([source])
    while queue:
        for node, neighbor in adjacency[queue.popleft()]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops
