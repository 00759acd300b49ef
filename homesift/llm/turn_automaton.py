"""State machine for valid conversation role sequences, with minimum-cost repair of invalid ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import chain, product, starmap
from math import inf
from typing import NamedTuple

import numpy as np

# A state is the role of the last message. States and roles are indices into ``TurnRules.states``.
START = UNKNOWN = 0


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


class TurnRepair(NamedTuple):
    """The repair of one turn: its new role, and either a merge or empty messages to prepend."""

    role: int
    inserted: tuple[int, ...]
    is_merged: bool
    cost: float


@dataclass(frozen=True)
class TurnRules:
    """A finite automaton of valid role transitions, with a cost for each repair operation.

    By default, an optional system message is followed by alternating user and assistant messages,
    ending with the assistant. Tool results may appear between two assistant messages.

    A turn with a ``fixed`` role is never relabeled, and fixed roles are never assigned to other
    turns or inserted messages. ``label`` is the cost of labeling a turn whose role is unknown.
    """

    follows: Mapping[str, Sequence[str]] = field(default_factory=_default_transitions)
    final: Sequence[str] = ("assistant",)
    fixed: Sequence[str] = ("tool",)
    merge: float = 2
    insert: float = 3
    relabel: float = 3.5
    label: float = 1

    def __post_init__(self) -> None:
        if any(self.ending(state) is None for state in range(len(self.states))):
            raise ValueError("A final role must be reachable from every role.")
        if np.isinf(self._step_costs.min(axis=2)).any():
            raise ValueError("Every fixed role must be reachable from every role.")

    @cached_property
    def states(self) -> tuple[str, ...]:
        """The start state, followed by every role in the transition table."""
        return tuple(
            dict.fromkeys(["start", *self.follows, *chain(*self.follows.values())])
        )

    def transfer_costs(self, roles: Sequence[int]) -> np.ndarray:
        """Return the minimum repair cost of these turns, indexed by start state and end state."""
        return compose_transfers(self._step_costs[list(roles)])

    def states_around(
        self, transfers: np.ndarray, start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the states before, between and after segments of turns in the minimum-cost repair.

        This is the Viterbi path through the segments' ``transfer_costs``. If ``end_state`` is None,
        the conversation ends after the last segment. Ties are broken by lowest state index.
        """
        state_ids = np.arange(len(self.states))
        costs = np.where(state_ids == start_state, 0, inf)
        backpointers = []
        for transfer in transfers:
            path_costs = costs[:, None] + transfer
            backpointers.append(path_costs.argmin(axis=0))
            costs = path_costs.min(axis=0)
        if end_state is None:
            end_state = (
                costs + [self.insert * len(self.ending(state)) for state in state_ids]
            ).argmin()
        states = [int(end_state)]
        for backpointer in reversed(backpointers):
            states.append(int(backpointer[states[-1]]))
        return states[::-1]

    def repair(
        self, roles: Sequence[int], start_state: int, end_state: int | None
    ) -> list[TurnRepair]:
        """Return the minimum-cost repairs for these turns. See ``states_around`` for the states."""
        states = self.states_around(
            self._step_costs[list(roles)], start_state, end_state
        )
        return list(map(self._step, roles, states, states[1:]))

    def ending(self, state: int) -> tuple[int, ...] | None:
        """Return the roles of the fewest empty messages needed to reach a final state."""
        final_states = [self.states.index(role) for role in self.final]
        paths = [
            self._paths[state][final]
            for final in final_states
            if final in self._paths[state]
        ]
        return () if state in final_states else min(paths, key=len, default=None)

    def _step(self, role: int, state: int, new_role: int) -> TurnRepair:
        label_cost = (
            0 if role == new_role else self.label if role == UNKNOWN else self.relabel
        )
        if role != new_role and {self.states[role], self.states[new_role]} & set(
            self.fixed
        ):
            label_cost = inf
        merge_cost = self.merge if new_role == state != START else inf
        options = [TurnRepair(new_role, (), True, label_cost + merge_cost)]
        if path := self._paths[state].get(new_role):
            options.append(
                TurnRepair(
                    new_role,
                    path[:-1],
                    False,
                    label_cost + self.insert * (len(path) - 1),
                )
            )
        return min(options, key=lambda step: step.cost)

    @cached_property
    def _step_costs(self) -> np.ndarray:
        state_ids = range(len(self.states))
        steps = starmap(self._step, product(state_ids, repeat=3))
        return np.array([step.cost for step in steps]).reshape([len(self.states)] * 3)

    @cached_property
    def _paths(self) -> list[dict[int, tuple[int, ...]]]:
        """The shortest non-empty path from each state to each reachable role, found by BFS."""
        all_paths = []
        for origin in range(len(self.states)):
            paths, frontier = {}, [(origin, ())]
            for state, path in frontier:
                for role in map(
                    self.states.index, self.follows.get(self.states[state], ())
                ):
                    if role not in paths:
                        paths[role] = (*path, role)
                        if self.states[role] not in self.fixed:
                            frontier.append((role, paths[role]))
            all_paths.append(paths)
        return all_paths


def compose_transfers(transfers: np.ndarray) -> np.ndarray:
    """Combine the transfer cost matrices of consecutive segments using the min-plus product."""
    return reduce(
        lambda acc, transfer: (acc[:, :, None] + transfer).min(axis=1), transfers
    )
