"""Minimum-cost flow solver for resharding plans. The network scales with the number of shards, not rows."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping
from typing import NamedTuple

_SOURCE = "source"
_SINK = "sink"
_BETWEEN_SITES = "between sites"


class Transfer(NamedTuple):
    """A transfer of `size` bytes from one shard to another."""

    old_shard: int
    new_shard: int
    size: int


class _ResidualNetwork:
    """A residual network. Arc `2k` is the k-th arc added, and arc `2k + 1` is its reverse arc."""

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[int]] = defaultdict(list)
        self._heads: list[Hashable] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        self._leaving[tail].append(len(self._heads))
        self._leaving[head].append(len(self._heads) + 1)
        self._heads += [head, tail]
        self._room += [capacity, 0]
        self._costs += [cost, -cost]

    def cheapest_flow(self) -> Iterator[tuple[list[Hashable], int]]:
        """Compute the min-cost max flow by successive shortest paths, then yield it as (path, amount) pairs."""
        while _SINK in (distances := self._distances()):

            def is_admissible(arc: int) -> bool:
                return (
                    self._room[arc] > 0
                    and self._via(arc, distances) == distances[self._heads[arc]]
                )

            for path in self._paths(is_admissible):
                self._push(path, min(self._room[arc] for arc in path))
        for path in self._paths(lambda arc: arc % 2 == 0 and self._room[arc + 1] > 0):
            amount = min(self._room[arc + 1] for arc in path)
            self._push(path, -amount)
            yield [self._heads[arc] for arc in path], amount

    def _push(self, path: list[int], amount: int) -> None:
        for arc in path:
            self._room[arc] -= amount
            self._room[arc ^ 1] += amount

    def _via(
        self, arc: int, distances: Mapping[Hashable, tuple[int, int]]
    ) -> tuple[int, int]:
        cost, hops = distances[self._heads[arc ^ 1]]
        return cost + self._costs[arc], hops + 1

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) from the source to each node. The hop count rules out zero-cost cycles."""
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            for arc in self._leaving[queue.popleft()]:
                head = self._heads[arc]
                distance = self._via(arc, distances)
                if self._room[arc] > 0 and (
                    head not in distances or distance < distances[head]
                ):
                    distances[head] = distance
                    queue.append(head)
        return distances

    def _paths(self, is_usable: Callable[[int], bool]) -> Iterator[list[int]]:
        """Yield source-to-sink paths. The caller must exhaust at least one arc of each path for this to terminate."""
        remaining_arcs = {node: list(arcs) for node, arcs in self._leaving.items()}
        path: list[int] = []
        while remaining_arcs.get(_SOURCE):
            node = self._heads[path[-1]] if path else _SOURCE
            if node == _SINK:
                yield path
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[self._heads[path.pop() ^ 1]].pop()
            elif is_usable(remaining_arcs[node][-1]):
                path.append(remaining_arcs[node][-1])
            else:
                remaining_arcs[node].pop()


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    sites: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit shards of the given sizes into the new capacities while moving the fewest bytes.

    Shards missing from `capacities` are drained. If `sites` maps shards to locations, the plan also minimizes
    cross-site traffic.
    """
    total_bytes = sum(sizes.values())
    sites = sites or {}
    if total_bytes > sum(capacities.values()) or any(
        capacity < 0 for capacity in capacities.values()
    ):
        raise ValueError(f"The capacities cannot hold {total_bytes} bytes.")
    network = _ResidualNetwork()
    for shard, size in sorted(sizes.items()):
        network.add(_SOURCE, ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        network.add(("old", shard), ("site", sites.get(shard)), size, cost=1)
    for shard, capacity in sorted(capacities.items()):
        network.add(("site", sites.get(shard)), ("new", shard), capacity)
        network.add(("new", shard), _SINK, capacity)
    for site in [None, *sorted(set(sites.values()))]:
        network.add(("site", site), _BETWEEN_SITES, total_bytes, cost=1)
        network.add(_BETWEEN_SITES, ("site", site), total_bytes)

    bytes_by_shard_pair: dict[tuple[int, int], int] = defaultdict(int)
    for ((_, old_shard), *_, (_, new_shard), _), amount in network.cheapest_flow():
        bytes_by_shard_pair[old_shard, new_shard] += amount
    return [
        Transfer(old_shard, new_shard, size)
        for (old_shard, new_shard), size in sorted(bytes_by_shard_pair.items())
        if old_shard != new_shard
    ]
