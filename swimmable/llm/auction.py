"""Shortest paths through a layered lattice using the auction algorithm.

Based on Bertsekas, "An auction algorithm for shortest paths" (1991). Each node has a price that
never exceeds the cost of any outgoing arc plus the price of that arc's target; an arc is tight when
the two are equal. The algorithm maintains a single path from the origin. If the terminal node's
price can be raised, it is raised and the path contracts; otherwise the path extends along a tight
arc. When the path reaches the goal, the prices solve the dual problem, and the shortest paths are
exactly those whose arcs are all tight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A state transition across one layer, with an integer cost."""

    label: str | int
    source: str
    target: str
    cost: int


# The arcs of each layer, sorted by label.
Lattice = Sequence[Sequence[Arc]]


class AuctionSolver:
    """Shortest-path solver that maintains node prices for paths ending in the state ``goal``.

    ``prices[depth]`` maps each of that layer's source states that can reach the goal to its price.
    """

    def __init__(self, lattice: Lattice, goal: str) -> None:
        self.prices: list[dict[str, int]] = [{goal: 0}]
        self._leaving: list[dict[str, list[Arc]]] = []
        for layer in reversed(lattice):
            next_prices, outgoing = self.prices[0], defaultdict(list)
            feasible = [arc for arc in layer if arc.target in next_prices]
            for arc in feasible:
                outgoing[arc.source].append(arc)
            # The sum of per-layer minimum costs is a lower bound on any path, so start prices there.
            initial_price = min(
                (arc.cost + next_prices[arc.target] for arc in feasible), default=0
            )
            self.prices.insert(0, dict.fromkeys(outgoing, initial_price))
            self._leaving.insert(0, outgoing)

    def cheapest_path(self, origin: str) -> list[Arc]:
        """Return the minimum-cost path from ``origin``, breaking ties by smallest label sequence.

        The goal must be reachable from ``origin``.
        """
        self._bid(origin)
        path, state = [], origin
        for depth, outgoing in enumerate(self._leaving):
            price, next_prices = self.prices[depth][state], self.prices[depth + 1]
            # Bidding also breaks ties by smallest label, so the first tight arc leads to the goal.
            path.append(
                next(
                    a
                    for a in outgoing[state]
                    if a.cost + next_prices[a.target] == price
                )
            )
            state = path[-1].target
        return path

    def _bid(self, origin: str) -> None:
        path = [origin]
        while (depth := len(path) - 1) < len(self._leaving):
            arcs, next_prices = self._leaving[depth][path[-1]], self.prices[depth + 1]
            bids = [arc.cost + next_prices[arc.target] for arc in arcs]
            if self.prices[depth][path[-1]] == (min_bid := min(bids)):
                path.append(arcs[bids.index(min_bid)].target)
            else:
                self.prices[depth][path[-1]] = min_bid
                if depth:
                    path.pop()


def collapse_lattice(lattice: Lattice) -> list[Arc]:
    """Collapse a lattice into one layer with an arc per connected pair of start and end states.

    Each arc is labelled with the rank of its shortest path, ordered by label sequence. A long
    lattice can therefore be collapsed segment by segment and then solved with the same result.
    """
    solvers = (
        AuctionSolver(lattice, goal) for goal in {arc.target for arc in lattice[-1]}
    )
    paths = [
        solver.cheapest_path(origin)
        for solver in solvers
        for origin in solver.prices[0]
    ]
    return [
        Arc(rank, path[0].source, path[-1].target, sum(arc.cost for arc in path))
        for rank, path in enumerate(sorted(paths))
    ]
