"""Optimal binary labelling of graph nodes via minimum cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut; ties go to the sink side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. ``edges`` are undirected (node, node, capacity) tuples.

    Flow is pushed from each node in turn along shortest augmenting paths. When no path remains,
    all visited nodes are permanently assigned to the source side, so later searches stay local.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _push_flow(start, end, predecessors, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and not on_source_side[neighbour]
                and neighbour not in predecessors
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors


def _push_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
