"""A state machine for valid conversation role sequences, with minimum-cost repair."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START = "start"

ALLOWED_NEXT_ROLES = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}

# The cost of each (state, next state) transition. Missing pairs are not allowed.
Transitions = Mapping[tuple[str, str], float]


class Move(NamedTuple):
    """The edit for one input turn: its cost, empty turns inserted before it, and a merge flag."""

    cost: float
    inserted: tuple[str, ...]
    merged: bool


@dataclass(frozen=True)
class TurnAutomaton:
    """An automaton whose state is the last turn's role and whose accepting states are ``final``.

    A turn can be merged into the previous one, relabelled, or preceded by inserted empty turns.
    Assigning a role to a turn whose role is null or unknown costs only ``naming_cost``.
    """

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_NEXT_ROLES.copy
    )
    final: tuple[str, ...] = ("assistant",)
    merge_cost: float = 2.0
    insert_cost: float = 4.0
    relabel_cost: float = 5.0
    naming_cost: float = 1.0

    @cached_property
    def bridges(self) -> dict[tuple[str, str], tuple[str, ...]]:
        """Map each (state, role) pair to the fewest turns to insert so that the role can follow."""
        shortest_paths = {}
        for state in self.followers:
            queue = [(state, ())]
            for current_state, path in queue:
                for role in self.followers[current_state]:
                    if (state, role) not in shortest_paths:
                        shortest_paths[state, role] = path
                        queue.append((role, (*path, role)))
        return shortest_paths

    @cached_property
    def closings(self) -> dict[str, tuple[str, ...]]:
        """Map each state that can reach a final state to the fewest empty turns needed to do so."""
        shortest_paths = dict.fromkeys(self.final, ())
        for (state, role), path in sorted(
            self.bridges.items(), key=lambda item: len(item[1])
        ):
            if role in self.final:
                shortest_paths.setdefault(state, (*path, role))
        return shortest_paths

    @cached_property
    def closing_costs(self) -> dict[str, float]:
        """Map each state to the cost of ending the conversation from it."""
        return {
            state: len(turns) * self.insert_cost
            for state, turns in self.closings.items()
        }

    @cached_property
    def transitions(self) -> dict[str | None, Transitions]:
        """Map each input role (None if unknown) to its minimum transition costs."""
        pairs = [
            *self.bridges,
            *((role, role) for role in self.followers if role != START),
        ]
        return {
            input_role: {pair: self.move(input_role, *pair).cost for pair in pairs}
            for input_role in (None, *self.followers)
        }

    def known(self, role: str | None) -> str | None:
        """Return the role trimmed and lowercased, or None if it is not a known role."""
        role = (role or START).strip().lower()
        return role if role != START and role in self.followers else None

    def move(self, input_role: str | None, state: str, role: str) -> Move:
        """Return the cheapest move placing a turn as ``role`` after ``state``, merging on ties."""
        role_cost = (
            0
            if input_role == role
            else self.relabel_cost if input_role else self.naming_cost
        )
        path = self.bridges.get((state, role))
        path_cost = math.inf if path is None else len(path) * self.insert_cost
        if state == role and self.merge_cost <= path_cost:
            return Move(role_cost + self.merge_cost, (), True)
        return Move(role_cost + path_cost, path, False)


def viterbi_forward(
    steps: Iterable[Transitions], start: str
) -> tuple[dict[str, float], list[dict[str, str]]]:
    """Return the minimum cost of each state after all steps, and the backpointers for each step."""
    costs, backpointers = {start: 0.0}, []
    for step in steps:
        next_costs, predecessors = {}, {}
        for (state, next_state), cost in step.items():
            if state in costs and costs[state] + cost < next_costs.get(
                next_state, math.inf
            ):
                next_costs[next_state], predecessors[next_state] = (
                    costs[state] + cost,
                    state,
                )
        costs = next_costs
        backpointers.append(predecessors)
    return costs, backpointers


def viterbi_path(
    steps: Iterable[Transitions], start: str, end_costs: Mapping[str, float]
) -> list[str]:
    """Return the states on a minimum-cost path, including ``start``. Ties keep the first found."""
    costs, backpointers = viterbi_forward(steps, start)
    path = [
        min(end_costs, key=lambda state: costs.get(state, math.inf) + end_costs[state])
    ]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return path[::-1]
