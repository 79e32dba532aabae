"""Two-way labelling of a small graph by a minimum cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence


class FlowNetwork:
    """Maximum flow by blocking flows on level graphs (Dinic), with capacities of any number type."""

    def __init__(self, n_nodes: int):
        self.arcs: list[list[int]] = [[] for _ in range(n_nodes)]
        self.to: list[int] = []
        self.capacity: list[float] = []

    def connect(self, a: int, b: int, forth: float, back: float = 0) -> None:
        for node, other, capacity in ((a, b, forth), (b, a, back)):
            self.arcs[node].append(len(self.to))
            self.to.append(other)
            self.capacity.append(capacity)

    def levels(self, source: int) -> list[int]:
        level = [-1] * len(self.arcs)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in self.arcs[node]:
                if self.capacity[arc] > 0 and level[self.to[arc]] < 0:
                    level[self.to[arc]] = level[node] + 1
                    queue.append(self.to[arc])
        return level

    def saturate(self, source: int, sink: int) -> None:
        while (level := self.levels(source))[sink] >= 0:
            following = [0] * len(self.arcs)
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    amount = min(self.capacity[arc] for arc in path)
                    for arc in path:
                        self.capacity[arc] -= amount
                        self.capacity[arc ^ 1] += amount
                    first = next(i for i, arc in enumerate(path) if self.capacity[arc] <= 0)
                    node = self.to[path[first] ^ 1]
                    del path[first:]
                elif following[node] < len(self.arcs[node]):
                    arc = self.arcs[node][following[node]]
                    if self.capacity[arc] > 0 and level[self.to[arc]] == level[node] + 1:
                        path.append(arc)
                        node = self.to[arc]
                    else:
                        following[node] += 1
                elif path:
                    node = self.to[path.pop() ^ 1]
                    following[node] += 1
                else:
                    break


def cheapest_labels(scores: Sequence[int], ties: Sequence[tuple[int, int, int]]) -> list[bool]:
    """Label every item true or false at the least total cost.

    Item i costs ``scores[i]`` if it is false and the score is positive, or ``-scores[i]`` if it is true and
    the score is negative. Each tie (i, j, cost) costs that much if its two items differ. Of equally cheap
    labellings, the one with the fewest true items is returned.
    """
    source, sink = len(scores), len(scores) + 1
    network = FlowNetwork(len(scores) + 2)
    for i, score in enumerate(scores):
        if score > 0:
            network.connect(source, i, score)
        elif score < 0:
            network.connect(i, sink, -score)
    for i, j, cost in ties:
        network.connect(i, j, cost, cost)
    network.saturate(source, sink)
    return [level >= 0 for level in network.levels(source)[:len(scores)]]
