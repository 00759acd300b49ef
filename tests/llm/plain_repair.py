"""Parser-free reference for conversation repair: align the rows with every valid role sequence."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise

Turn = tuple[int | None, str, str]
ROLE_NAMES = {"u": "user", "a": "assistant"}


def generate_alternating_sequences(n_rows: int) -> list[str]:
    """Return the valid role-initial sequences a minimum-cost repair of ``n_rows`` rows can have."""
    return [
        "",
        *(prefix + "ua" * n for n in range(1, n_rows + 2) for prefix in ("", "s")),
    ]


def find_min_cost_alignment(
    initials: Sequence[str],
    defects: Sequence[str | None],
    targets: Iterable[str],
    given: str = "ua",
) -> tuple[int, str, str]:
    """Return the minimum ``(cost, edit script, target)`` over all alignments with any target."""

    @cache
    def align(index: int, target: str) -> tuple[float, str]:
        if index == len(initials) and not target:
            return 0, ""
        edits = []
        if target and target[0] in given:
            edits.append((2, "I", index, target[1:]))
        if index < len(initials):
            edits.append((3, "D", index + 1, target))
            if target and defects[index] not in ("blank", "duplicate"):
                penalty = defects[index] == "truncated"
                if target[0] == initials[index]:
                    edits.append((penalty, "K", index + 1, target[1:]))
                if target[0] in given:
                    edits.append((penalty + 2, "R", index + 1, target[1:]))
        candidates = ((cost, op, align(*next_state)) for cost, op, *next_state in edits)
        alignments = (
            (cost + suffix[0], op + suffix[1]) for cost, op, suffix in candidates
        )
        return min(alignments, default=(float("inf"), ""))

    return min((*align(0, target), target) for target in targets)


def repair_conversation(turns: Iterable[Turn]) -> dict:
    """Return the repair report for one conversation, including its repaired ``messages``."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            defects.append("blank")
        elif any(previous[1:] == (role, text) for previous in turns[:index]):
            defects.append("duplicate")
        else:
            defects.append(None if non_whitespace[-1] in ".!?" else "truncated")

    initials = [role[:1] for _, role, _ in turns]
    cost, edit_script, target = find_min_cost_alignment(
        initials, defects, generate_alternating_sequences(len(turns))
    )
    rows = iter(turns)
    roles = iter(target)
    messages = []
    for op in edit_script:
        turn, role, text = (None, None, "") if op == "I" else next(rows)
        if op != "D":
            target_role = ROLE_NAMES.get(next(roles))
            messages.append(
                {"turn": turn, "role": role if op == "K" else target_role, "text": text}
            )

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    transcript = "\n".join(
        f"{message['role']}:{message['text']}" for message in messages
    )
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost,
        "audit": edit_script,
        "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
        "messages": messages,
    }
