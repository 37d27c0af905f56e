"""Compute the minimum cut of a small graph using maximum flow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes total gain minus the weight of cut `edges`.

    A positive gain is the capacity of an arc from the source, and a negative one that of an arc to
    the sink. All source arcs start saturated. Each iteration computes distances to the sink by
    breadth-first search and pushes excess flow towards it, until no excess can reach the sink.
    Ties are resolved in favour of the largest set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        distance = {node: 0 for node, amount in enumerate(excess) if amount < 0}
        bfs_order = list(distance)
        for node in bfs_order:
            for neighbour in residual[node]:
                if neighbour not in distance and residual[neighbour][node]:
                    distance[neighbour] = distance[node] + 1
                    bfs_order.append(neighbour)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(excess))]
        for node in reversed(bfs_order):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbour) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    excess[node] -= flow
                    excess[neighbour] += flow
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow
