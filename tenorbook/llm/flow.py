"""Minimum-cost flow, for networks with a node per file or shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable


class FlowNetwork:
    """A flow network with integer capacities and costs. Arc `n ^ 1` is the reverse of arc `n` in the residual graph."""

    def __init__(self):
        self._leaving: dict[Hashable, list[int]] = defaultdict(list)
        self._head: list[Hashable] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> int:
        """Add an arc and return its index. The cost per unit must be non-negative."""
        arc = len(self._head)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._head += [head, tail]
        self._room += [capacity, 0]
        self._cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc."""
        return self._room[arc ^ 1]

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow by repeatedly saturating all shortest augmenting paths."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: deque(
                    arc
                    for arc in self._leaving[node]
                    if self._room[arc]
                    and distances[self._head[arc]] == (cost + self._cost[arc], hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            while self._push(source, sink, math.inf, admissible_arcs):
                pass

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost to each reachable node in the residual graph, and the fewest hops at that cost."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self._leaving[node]:
                new_distance = (cost + self._cost[arc], hops + 1)
                if self._room[arc] and new_distance < distances.get(
                    self._head[arc], (math.inf, 0)
                ):
                    distances[self._head[arc]] = new_distance
                    queue.append(self._head[arc])
        return distances

    def _push(
        self,
        node: Hashable,
        sink: Hashable,
        limit: float,
        admissible_arcs: dict[Hashable, deque[int]],
    ) -> int:
        """Push up to `limit` units along one augmenting path, pruning dead-end arcs. Return the amount pushed."""
        if node == sink:
            return limit
        while admissible_arcs[node]:
            arc = admissible_arcs[node][0]
            pushed = self._room[arc] and self._push(
                self._head[arc], sink, min(limit, self._room[arc]), admissible_arcs
            )
            if pushed:
                self._room[arc] -= pushed
                self._room[arc ^ 1] += pushed
                return pushed
            admissible_arcs[node].popleft()
        return 0
