"""Role grammar and minimum-cost repair of role sequences that violate it.

The search is a generalised LR parse (Tomita, 1986) that explores every LR(0) shift and reduction,
and every edit, simultaneously. The resulting stacks share their lower nodes in a graph-structured
stack. Equivalent stacks are merged, keeping the minimum ``Repair``, so the work per row does not
depend on the number of preceding rows.

Two stacks are equivalent if they have the same top LR state, unless a reduction could distinguish
them by their lower nodes. Each equivalence class is a numbered parser state, so a segment of rows
can be parsed starting from any of them.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# A chat is either empty or an optional system message followed by complete exchanges.
# The first symbol is the start symbol.
ALTERNATING_RULES = {
    "Chat": ["", "Dialogue"],
    "Dialogue": ["Exchange", "system Exchange", "Dialogue Exchange"],
    "Exchange": ["user assistant"],
}
START_STATE = 0


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, and the penalty for retaining a ``truncated`` row. Keeping costs 0."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit must cost something.")


class Token(NamedTuple):
    """Parser input for a single row."""

    initial: str
    must_go: bool
    is_truncated: bool


class Repair(NamedTuple):
    """A sequence of edits. Repairs compare by cost, then audit, then roles; the minimum is best."""

    cost: int = 0
    # One letter per edit: Keep, Rerole, Delete or Insert.
    audit: str = ""
    # The role initial of each output message.
    initials: str = ""

    def then(self, cost: int, audit: str, initials: str = "") -> "Repair":
        """Return a new repair with the given edits appended."""
        return Repair(self.cost + cost, self.audit + audit, self.initials + initials)


class _Node(NamedTuple):
    state: int
    below: "_Node | None"


_STACK_BOTTOM = _Node(0, None)
# Maps each parser state to the best repair that reaches it and the corresponding stack node.
_RepairsByState = dict[int, tuple[Repair, _Node]]
# Transfer table: the best repair of a segment of rows, keyed by (start state, end state).
Transfer = dict[tuple[int, int], Repair]


class RoleGrammar:
    """Grammar that defines the valid role sequences.

    ``rules`` maps each nonterminal to its alternatives. A symbol without rules is a role, and rows
    are matched to roles by their first character. Only ``assignable`` roles can be assigned to rows
    or inserted. Repetition must use left recursion, which keeps the stacks shallow; every regular
    language has such a grammar.
    """

    def __init__(
        self,
        rules: Mapping[str, Sequence[str]] = ALTERNATING_RULES,
        assignable: Sequence[str] = ("user", "assistant"),
        costs: EditCosts = EditCosts(),
    ) -> None:
        productions = [
            (head, tuple(body.split())) for head in rules for body in rules[head]
        ]
        roles = {symbol for _, body in productions for symbol in body} - rules.keys()
        self.roles = {role[0]: role for role in sorted(roles)}
        if len(self.roles) < len(roles) or not roles >= set(assignable):
            raise ValueError(
                "Roles must have distinct initials, and include the assignable ones."
            )
        self._assignable = [role[0] for role in assignable]
        self._costs = costs
        self._gotos, self._reductions = _build_lr0_tables(productions)
        accept_node = _Node(
            self._gotos[_STACK_BOTTOM.state][productions[0][0]], _STACK_BOTTOM
        )
        # All other LR states are just intermediate steps in a chain of reductions.
        self._lasting = {accept_node.state} | {
            i for i, goto in enumerate(self._gotos) if roles & {*goto}
        }
        self._top_of = self._numbered_tops()
        self._entries = {state_id: stack for stack, state_id in self._top_of.items()}
        self.accepting = self._top_of.get(accept_node)
        if self.accepting not in self.repairs([], START_STATE, is_last=True):
            raise ValueError(
                "Insertions alone must be able to make a legal conversation."
            )

    def repairs(
        self, tokens: Iterable[Token], before: int, is_last: bool
    ) -> dict[int, Repair]:
        """Return the best repair of ``tokens`` from state ``before`` to each reachable end state.

        Insertions are attributed to the next row, except at the end of the conversation.
        """
        frontier = {
            self._top_of[node]: (Repair(), node)
            for node in self._reduced(self._entries[before])
        }
        for token in tokens:
            frontier = self._advanced(self._with_insertions(frontier), token)
        if is_last:
            frontier = self._with_insertions(frontier)
        return {state_id: repair for state_id, (repair, _) in frontier.items()}

    def transfer(self, tokens: Sequence[Token], is_last: bool) -> Transfer:
        """Return the compacted transfer table of ``repairs`` from every start state."""
        return _compact_transfer(
            {
                (before, after): repair
                for before in self._entries
                for after, repair in self.repairs(tokens, before, is_last).items()
            }
        )

    def legal_pairs(self) -> set[str]:
        """Return the initials of every valid pair of adjacent roles."""
        return {
            first + second
            for node in self._entries.values()
            for first in self.roles
            for next_node in self._shifted(node, first)
            for second in self.roles
            if self._shifted(next_node, second)
        }

    def _advanced(self, frontier: _RepairsByState, token: Token) -> _RepairsByState:
        """Consume one row, trying to delete it, keep it and reassign it to each other role."""
        edits_by_initial = {}
        if not token.must_go:
            penalty = self._costs.truncated * token.is_truncated
            edits_by_initial = dict.fromkeys(
                self._assignable, (penalty + self._costs.rerole, "R")
            )
            edits_by_initial[token.initial] = (penalty, "K")
        next_frontier: _RepairsByState = {}
        for repair, node in frontier.values():
            self._merge(next_frontier, repair.then(self._costs.delete, "D"), node)
            for initial, edit in edits_by_initial.items():
                for next_node in self._shifted(node, initial):
                    self._merge(next_frontier, repair.then(*edit, initial), next_node)
        return next_frontier

    def _with_insertions(self, frontier: _RepairsByState) -> _RepairsByState:
        worklist = list(frontier.values())
        for repair, node in worklist:
            for initial in self._assignable:
                for next_node in self._shifted(node, initial):
                    candidate = repair.then(self._costs.insert, "I", initial)
                    if self._merge(frontier, candidate, next_node):
                        worklist.append((candidate, next_node))
        return frontier

    def _shifted(self, node: _Node, initial: str) -> list[_Node]:
        state = self._gotos[node.state].get(self.roles.get(initial))
        return [] if state is None else self._reduced(_Node(state, node))

    def _reduced(self, node: _Node) -> list[_Node]:
        """Return the stacks reachable by zero or more reductions that can shift or accept."""
        stacks = [node]
        for stack in stacks:
            for head, length in self._reductions[stack.state]:
                base = stack
                for _ in range(length):
                    base = base.below
                if (
                    reduced := _Node(self._gotos[base.state][head], base)
                ) not in stacks:
                    stacks.append(reduced)
            if len(stacks) > len(self._gotos) ** 2:
                raise ValueError(
                    "The grammar's empty rules can be applied without end."
                )
        return [stack for stack in stacks if stack.state in self._lasting]

    def _merge(self, frontier: _RepairsByState, repair: Repair, stack: _Node) -> bool:
        """Store the repair if it is the best so far for its state, and return whether it is."""
        state_id = self._top_of[stack]
        if is_better := state_id not in frontier or repair < frontier[state_id][0]:
            frontier[state_id] = repair, stack
        return is_better

    def _numbered_tops(self) -> dict[_Node, int]:
        """Map stacks to parser states by partition refinement, starting from the top LR states."""
        stacks, transitions = [_STACK_BOTTOM], {}
        for stack in stacks:
            if _has_repeated_top_state(stack):
                raise ValueError("Write the grammar with left recursion only.")
            transitions[stack] = [
                self._reduced(stack),
                *(self._shifted(stack, initial) for initial in self.roles),
            ]
            stacks.extend(
                node
                for targets in transitions[stack]
                for node in targets
                if node not in stacks
            )

        state_ids = {stack: stack.state for stack in stacks}
        while True:
            ids_by_signature, refined_ids = {}, {}
            for stack in stacks:
                successors = (
                    frozenset(map(state_ids.get, targets))
                    for targets in transitions[stack]
                )
                refined_ids[stack] = ids_by_signature.setdefault(
                    (state_ids[stack], *successors), len(ids_by_signature)
                )
            if refined_ids == state_ids:
                return state_ids
            state_ids = refined_ids


def compose_transfers(transfers: Sequence[Transfer]) -> Transfer:
    """Compose the transfer tables of consecutive segments into one."""
    composed = transfers[0]
    for transfer in transfers[1:]:
        extended: Transfer = {}
        for (before, middle), prefix in composed.items():
            for (start, after), suffix in transfer.items():
                if start == middle:
                    candidate = prefix.then(*suffix)
                    extended[before, after] = min(
                        candidate, extended.get((before, after), candidate)
                    )
        composed = _compact_transfer(extended)
    return composed


def find_boundary_states(
    transfers: Sequence[Transfer], before: int, after: int
) -> list[int]:
    """Return the state at each segment boundary along the best repair, including both ends."""
    best_repairs = {before: Repair()}
    backpointers = []
    for transfer in transfers:
        candidates: dict[int, list[tuple[Repair, int]]] = {}
        for (start, end), repair in transfer.items():
            if start in best_repairs:
                candidates.setdefault(end, []).append(
                    (best_repairs[start].then(*repair), start)
                )
        best_paths = {end: min(paths) for end, paths in candidates.items()}
        best_repairs = {end: repair for end, (repair, _) in best_paths.items()}
        backpointers.append({end: start for end, (_, start) in best_paths.items()})
    states = [after]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]


def _compact_transfer(transfer: Transfer) -> Transfer:
    """Encode each audit and role sequence as a single character that preserves its sort order.

    All audits of a segment end on its last row, so none is a prefix of another. Their rank is
    therefore enough to compare any two longer audits that are equal up to this segment.
    """

    def encode_ranks(values: Iterable[str]) -> dict[str, str]:
        return {
            value: chr(ord("0") + rank)
            for rank, value in enumerate(sorted(set(values)))
        }

    audit_ranks = encode_ranks(repair.audit for repair in transfer.values())
    role_ranks = encode_ranks(repair.initials for repair in transfer.values())
    return {
        states: Repair(cost, audit_ranks[audit], role_ranks[initials])
        for states, (cost, audit, initials) in transfer.items()
    }


def _has_repeated_top_state(stack: _Node) -> bool:
    node = stack.below
    while node and node.state != stack.state:
        node = node.below
    return node is not None


def _build_lr0_tables(
    productions: Sequence[tuple[str, tuple[str, ...]]],
) -> tuple[list[dict[str, int]], list[list[tuple[str, int]]]]:
    """Build each state's goto table and its reductions, as (head, body length) pairs."""

    def compute_closure(items: list[tuple]) -> list[tuple]:
        for _, body, dot in items:
            predicted = (
                (*rule, 0) for rule in productions if body[dot : dot + 1] == rule[:1]
            )
            items.extend(item for item in predicted if item not in items)
        return sorted(items)

    states = [compute_closure([("", productions[0][:1], 0)])]
    gotos = []
    reductions = []
    for state in states:
        kernels: dict[str, list[tuple]] = {}
        for head, body, dot in state:
            if dot < len(body):
                kernels.setdefault(body[dot], []).append((head, body, dot + 1))
        targets = {
            symbol: compute_closure(kernel) for symbol, kernel in kernels.items()
        }
        states.extend(target for target in targets.values() if target not in states)
        gotos.append(
            {symbol: states.index(target) for symbol, target in targets.items()}
        )
        reductions.append(
            [(head, dot) for head, body, dot in state if head and dot == len(body)]
        )
    return gotos, reductions
