"""Edits that restore role alternation in a conversation, as a lattice with one layer per row.

A valid conversation is either empty or has an optional system message followed by one or more
user/assistant pairs. Each lattice state is the initial of the most recent role.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from swimmable.llm.auction import Arc, AuctionSolver, Lattice

START = "^"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
END = "$"
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_TRANSITIONS = (SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# A row's shape is a two-character code: the initials of its role and fault, each or else OTHER.
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
OTHER = "-"

_STATES = (START, SYSTEM, USER, ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated row. ``KEEP`` costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")


class EditScript(NamedTuple):
    """A sequence of edit codes with its total cost and the resulting messages.

    Each message is a pair of its row index (None if inserted) and its new role (None if kept).
    """

    audit: str
    cost: int
    messages: list[tuple[int | None, str | None]]


def build_lattice(costs: EditCosts, shapes: str, is_final: bool) -> Lattice:
    """Build the lattice for the row shapes, terminating in ``END`` if they end the conversation."""
    layers = [
        _row_layer(costs, *shape)
        for shape in zip(shapes[::2], shapes[1::2], strict=True)
    ]
    return [*layers, _closing_layer(costs)] if is_final else layers


@functools.lru_cache(maxsize=4_096)
def cheapest_script(
    costs: EditCosts, shapes: str, origin: str = START, goal: str = END
) -> EditScript:
    """Return the minimum-cost edit script between two states, breaking ties by ASCII order."""
    path = AuctionSolver(build_lattice(costs, shapes, goal == END), goal).cheapest_path(
        origin
    )
    messages = []
    for row_index, arc in enumerate(path):
        state = arc.source
        for edit in arc.label.removesuffix(DELETE):
            state = _expected_role(state)
            role = None if edit == KEEP else ROLE_NAMES[state]
            messages.append((None if edit == INSERT else row_index, role))
    return EditScript(
        "".join(arc.label for arc in path), sum(arc.cost for arc in path), messages
    )


@functools.cache
def _row_layer(costs: EditCosts, initial: str, fault: str) -> list[Arc]:
    """Return the minimum-cost arc per state pair: optional insertions, then one edit of the row."""
    arcs = []
    penalty = costs.truncated * (fault == TRUNCATED[0])
    for label, source, state, cost in _insertions(costs):
        arcs.append(Arc(label + DELETE, source, state, cost + costs.delete))
        if fault in (BLANK[0], DUPLICATE[0]):
            continue
        arcs.append(
            Arc(
                label + REROLE,
                source,
                _expected_role(state),
                cost + penalty + costs.rerole,
            )
        )
        if initial == _expected_role(state) or (state, initial) == (START, SYSTEM):
            arcs.append(Arc(label + KEEP, source, initial, cost + penalty))
    worst_first = sorted(arcs, key=lambda arc: (arc.cost, arc.label), reverse=True)
    return sorted({(arc.source, arc.target): arc for arc in worst_first}.values())


def _closing_layer(costs: EditCosts) -> list[Arc]:
    accepting_arcs = (
        arc for arc in _insertions(costs) if arc.target in (START, ASSISTANT)
    )
    return sorted(arc._replace(target=END) for arc in accepting_arcs)


def _insertions(costs: EditCosts) -> Iterator[Arc]:
    """Yield arcs for zero to two insertions from each state. A third would only form a cycle."""
    for source in _STATES:
        state = source
        for count in range(3):
            yield Arc(INSERT * count, source, state, count * costs.insert)
            state = _expected_role(state)


def _expected_role(state: str) -> str:
    return ASSISTANT if state == USER else USER
