"""Minimum-cost maximum flow by successive shortest paths, for networks with one or two nodes per shard."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge from ``tail`` to ``head`` that carries up to ``capacity`` units at ``cost`` per unit."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc. All current shortest paths are saturated before distances are recomputed."""
    # Residual arc ``2 * i`` is arc ``i``, and ``2 * i + 1`` is its reverse.
    heads = [endpoint for arc in arcs for endpoint in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    outgoing = defaultdict(list)
    for arc in range(len(heads)):
        outgoing[heads[arc ^ 1]].append(arc)

    def compute_distances() -> dict[Hashable, tuple[int, int]]:
        """Return (cost, hops) from the source. Breaking ties by hop count keeps the shortest-path graph acyclic."""
        distances = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, (cost, hops) = queue.popleft()
            for arc in outgoing[node] if distances[node] == (cost, hops) else ():
                if residual[arc] and (cost + costs[arc], hops + 1) < distances.get(
                    heads[arc], (math.inf, 0)
                ):
                    distances[heads[arc]] = (cost + costs[arc], hops + 1)
                    queue.append((heads[arc], distances[heads[arc]]))
        return distances

    while sink in (distances := compute_distances()):
        admissible = {
            node: [
                arc
                for arc in reversed(outgoing[node])
                if distances.get(heads[arc]) == (cost + costs[arc], hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        path: list[int] = []
        while admissible[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path = []
            elif not admissible[node]:
                admissible[heads[path.pop() ^ 1]].pop()
            elif residual[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
    return residual[1::2]
