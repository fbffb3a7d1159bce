"""Minimum s-t cuts of small graphs using augmenting paths."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut; ties go to the sink side.

    ``terminal_capacities`` holds each node's capacity from the source or, if negative, to the sink.
    ``edges`` are undirected ``(u, v, capacity)`` tuples. Flow is pushed along shortest augmenting
    paths until a search finds none. The nodes visited by that search cannot reach the sink, so
    they are assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, residual, excess, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
            else:
                _augment(start, end, parents, residual, excess)
    return source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the nearest node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
