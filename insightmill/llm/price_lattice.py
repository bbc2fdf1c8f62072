"""Minimum-cost repair of a short sequence of turns, using the auction algorithm for shortest paths (Bertsekas, 1991).

Each lattice node pairs a position before or after a turn with a state, which records how the repaired conversation
ends so far. Each arc is an edit. A node's price is a lower bound on the remaining cost from that node. The auction
maintains a single path from the origin: if its last node has a *tight* arc, one whose cost equals the price
difference, the path is extended; otherwise that node's price is raised and the path is contracted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

STATES = EMPTY, SYSTEM, USER, ASSISTANT = range(4)

# Each turn is encoded as one letter: its role's initial, or ``o`` for any other role, in upper case if the text is
# truncated. This code marks a turn that must be deleted.
UNUSABLE_TURN = "x"

# Indexed by state: the initial of the role expected next, and the resulting state.
_EXPECTED_NEXT_TURN = (("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER))

Arc = tuple[str, int, int]


@dataclass(frozen=True)
class EditCosts:
    """The integer cost of each edit, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.insert) < 1 or min(self.delete, self.truncated) < 0:
            raise ValueError(
                "changing a role and inserting must cost something, and no cost may be negative"
            )

    @property
    def closing(self) -> tuple[int, ...]:
        """The cost of the insertions needed to end a conversation from each state."""
        return tuple(self.insert * len(get_closing_edits(state)) for state in STATES)


def get_closing_edits(state: int) -> str:
    """Return the insertions needed for a conversation in ``state`` to end with an assistant turn."""
    return ("", "II", "I", "")[state]


def _outgoing_arcs(turn: str, position: int, state: int, costs: EditCosts) -> list[Arc]:
    """Return a node's outgoing arcs as (edit, cost, target) tuples, sorted alphabetically by edit."""
    base, next_base, (expected_role, next_state) = (
        position * len(STATES),
        (position + 1) * len(STATES),
        _EXPECTED_NEXT_TURN[state],
    )
    arcs = [
        ("D", costs.delete, next_base + state),
        ("I", costs.insert, base + next_state),
    ]
    if turn == UNUSABLE_TURN:
        return arcs
    penalty = costs.truncated * turn.isupper()
    if turn.lower() == expected_role:
        return [*arcs, ("K", penalty, next_base + next_state)]
    if turn.lower() == "s" and state == EMPTY:
        arcs.append(("K", penalty, next_base + SYSTEM))
    return [*arcs, ("R", costs.rerole + penalty, next_base + next_state)]


class Lattice:
    """The edit graph for ``turns``. Nodes are numbered by position, then state; the last position holds the exits."""

    def __init__(self, turns: str, costs: EditCosts) -> None:
        self.arcs = [
            _outgoing_arcs(turn, pos, state, costs)
            for pos, turn in enumerate(turns)
            for state in STATES
        ]
        min_truncated_cost = min(costs.truncated, costs.delete)
        self._unavoidable = [
            costs.delete if t == UNUSABLE_TURN else min_truncated_cost * t.isupper()
            for t in turns
        ]

    def _opening_prices(self, exit_prices: Sequence[float]) -> list[float]:
        """Return initial prices: the remaining turns' unavoidable cost plus the lowest potentially reachable exit price."""
        remaining_cost, prices = sum(self._unavoidable), []
        for cost in self._unavoidable:
            prices += [
                remaining_cost + min(exit_prices[min(state, USER) :])
                for state in STATES
            ]
            remaining_cost -= cost
        return [*prices, *exit_prices]

    def auction(
        self, exit_prices: Sequence[float], origins: Sequence[int] = STATES
    ) -> list[float]:
        """Return node prices in which each origin's price is its shortest-path cost to an exit, including the exit price.

        Each origin is warm-started from the prices left by earlier ones. A disallowed exit has an infinite price.
        """
        prices = self._opening_prices(exit_prices)
        for origin in origins:
            path = [origin]
            while path[-1] < len(self.arcs) and prices[origin] < math.inf:
                node = path[-1]
                bid, _, target = min(
                    [
                        (cost + prices[target], edit, target)
                        for edit, cost, target in self.arcs[node]
                    ]
                )
                if bid == prices[node]:
                    path.append(target)
                elif node != origin:
                    path.pop()
                prices[node] = bid
        return prices

    def trace(self, prices: Sequence[float], origin: int) -> tuple[str, int, int]:
        """Return the edits, cost and final state of the lexicographically first shortest path from an auction origin.

        Shortest paths use only tight arcs, and the auction has already priced out alphabetically earlier tight arcs
        that lead to dead ends, so following the first tight arc is always correct.
        """
        node, edits = origin, []
        while node < len(self.arcs):
            edit, node = next(
                (edit, dst)
                for edit, cost, dst in self.arcs[node]
                if cost + prices[dst] == prices[node]
            )
            edits.append(edit)
        return "".join(edits), int(prices[origin] - prices[node]), node % len(STATES)

    def crossing_costs(self) -> list[float]:
        """Return the minimum cost from each entry state to each exit state, as a flattened row-major matrix."""
        columns = [
            self.auction([0 if state == target else math.inf for state in STATES])
            for target in STATES
        ]
        return [prices[origin] for origin in STATES for prices in columns]
