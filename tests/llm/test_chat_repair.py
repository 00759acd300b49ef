"""Test that chat repairs are valid and have minimum cost. All conversations are synthetic."""

import re
from collections import defaultdict
from functools import cache
from itertools import product
from math import inf
from random import Random

import pytest

from homesift.llm.chat_repair import repair_and_render
from homesift.llm.turn_automaton import TurnRules
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}
VALID_ROLE_PATTERN = re.compile("s?(ua)+")


def make_turns_df(spark, rows):
    return create_df(
        spark, TURNS_SCHEMA, (dict(zip(TURNS_SCHEMA, row)) for row in rows)
    )


def make_conversations_df(spark, role_sequences):
    rows = (
        (conv_id, turn, ROLE_NAMES[letter], f"t{turn}")
        for conv_id, letters in enumerate(role_sequences)
        for turn, letter in enumerate(letters)
    )
    return make_turns_df(spark, rows).repartition(3)


def collect_conversation_parts(rendered_df) -> dict[int, list[dict]]:
    parts = defaultdict(list)
    for row in collect_rows(rendered_df.sort("part")):
        parts[row["conv_id"]].append(row)
    return parts


def extract_messages(parts: list[dict]) -> list[tuple[str, str]]:
    """Return a conversation's (role, body) messages, asserting that each part is well formed."""
    messages = []
    for part in parts:
        parsed = re.findall(
            r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", part["text"], re.DOTALL
        )
        rendered = "".join(
            f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in parsed
        )
        assert (rendered, len(parts)) == (part["text"], part["n_parts"])
        assert part["roles"] == [role for role, _ in parsed]
        if part["continues_message"]:
            (role, prefix), (next_role, continuation) = messages.pop(), parsed[0]
            assert role == next_role
            parsed[0] = role, f"{prefix}\n\n{continuation}"
        messages += parsed
    return messages


@cache
def brute_force_min_cost(letters: str, done: str = "") -> float:
    """Return the minimum cost of a valid repair by trying every relabel, merge and insertion."""
    if not re.fullmatch("s?(ua)*u?", done):
        return inf
    insertions = [
        "".join(roles) for n in range(3) for roles in product("sua", repeat=n)
    ]
    if not letters:
        return min(
            3 * len(suffix) if VALID_ROLE_PATTERN.fullmatch(done + suffix) else inf
            for suffix in insertions
        )
    costs = []
    for role in "sua":
        relabel_cost = 0 if role == letters[0] else 1 if letters[0] == "?" else 3.5
        for inserted in insertions:
            remaining_cost = brute_force_min_cost(letters[1:], done + inserted + role)
            costs.append(relabel_cost + 3 * len(inserted) + remaining_cost)
        if done.endswith(role):
            costs.append(relabel_cost + 2 + brute_force_min_cost(letters[1:], done))
    return min(costs)


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_all_short_conversations_get_valid_min_cost_repair(spark, part_turns):
    role_sequences = [
        "".join(letters)
        for n in range(1, 6)
        for letters in product(ROLE_NAMES, repeat=n)
    ]
    conversations = collect_conversation_parts(
        repair_and_render(
            make_conversations_df(spark, role_sequences), part_turns=part_turns
        )
    )
    for conv_id, letters in enumerate(role_sequences):
        parts, repaired = conversations[conv_id], extract_messages(
            conversations[conv_id]
        )
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in repaired))
        assert sum(part["cost"] for part in parts) == brute_force_min_cost(letters)
        bodies = " ".join(body for _, body in repaired)
        assert bodies.split() == [f"t{n}" for n in range(len(letters))]


def test_each_repair_type_is_rendered_and_counted(spark):
    conversations = collect_conversation_parts(
        repair_and_render(make_conversations_df(spark, ["uua", "uaaa", "su"]))
    )
    assert extract_messages(conversations[0]) == [
        ("user", "t0\n\nt1"),
        ("assistant", "t2"),
    ]
    assert extract_messages(conversations[1]) == list(
        zip(["user", "assistant"] * 2, ["t0", "t1", "t2", "t3"])
    )
    assert extract_messages(conversations[2]) == [
        ("system", "t0"),
        ("user", "t1"),
        ("assistant", ""),
    ]
    count_columns = ("n_merged", "n_relabelled", "n_inserted")
    counts = [
        tuple(map(part.get, count_columns))
        for n in range(3)
        for part in conversations[n]
    ]
    assert counts == [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    [part] = conversations[1]
    assert [part["text"][s["start"] : s["stop"]] for s in part["assistant_spans"]] == [
        "t1",
        "t3",
    ]


def test_custom_rules_are_applied_and_validated(spark):
    rules = TurnRules(final=("user", "assistant"), merge=9, relabel=9)
    conversations = collect_conversation_parts(
        repair_and_render(make_conversations_df(spark, ["uu"]), rules)
    )
    assert extract_messages(conversations[0]) == [
        ("user", "t0"),
        ("assistant", ""),
        ("user", "t1"),
    ]
    with pytest.raises(ValueError):
        TurnRules(follows={"start": ["user"]})


@pytest.mark.usefixtures("at_any_scale")
def test_long_conversations_split_into_bounded_parts_at_same_repair_cost(spark):
    long_df = make_conversations_df(
        spark, ["".join(Random(1).choices("uuuaaas?", k=3000))]
    )
    tied_turns_df = make_turns_df(
        spark, ((1, 0, ROLE_NAMES["ua"[n % 2]], f"t{n}") for n in range(3000))
    )
    [unsplit] = collect_conversation_parts(
        repair_and_render(long_df, part_turns=10_000)
    )[0]
    conversations = collect_conversation_parts(
        repair_and_render(long_df.union(tied_turns_df), part_turns=50)
    )
    assert sum(part["cost"] for part in conversations[0]) == unsplit["cost"]
    for parts in conversations.values():
        assert [(part["part"], part["n_turns"]) for part in parts] == [
            (n, 50) for n in range(60)
        ]
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role, _ in extract_messages(parts))
        )


def test_conversation_just_over_part_limit_yields_two_well_formed_parts(spark):
    parts = collect_conversation_parts(
        repair_and_render(make_conversations_df(spark, ["ua" * 513]))
    )[0]
    assert [len(part["roles"]) for part in parts] == [1024, 2]
    assert [body for _, body in extract_messages(parts)] == [
        f"t{n}" for n in range(1026)
    ]


def test_tool_output_keeps_role_and_is_excluded_from_assistant_spans(spark):
    chats = [
        ["user", "assistant", "tool"],
        ["tool", "tool", "assistant"],
        ["user", "function"],
    ]
    rows = [
        (n, turn, role, role)
        for n, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    parts = collect_rows(repair_and_render(make_turns_df(spark, rows)).sort("conv_id"))
    initials = ["".join(role[0] for role in part["roles"]) for part in parts]
    span_texts = [
        [part["text"][s["start"] : s["stop"]] for s in part["assistant_spans"]]
        for part in parts
    ]
    assert (initials, span_texts) == (
        ["uata", "uatta", "ua"],
        [["assistant"], ["assistant"], []],
    )


def test_identical_turns_with_null_turn_number_are_not_deduplicated(spark):
    [parts] = collect_conversation_parts(
        repair_and_render(make_turns_df(spark, [(1, None, "user", "yes")] * 2))
    ).values()
    assert "".join(body for _, body in extract_messages(parts)).count("yes") == 2


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = "long " * 1_000_000
    rows = [
        *[(1, -1, " USER ", "hi")] * 3,
        *[
            (1, None, None, long_text),
            (1, 5, "user", None),
            (1, 0, "assistant", "<|im_end|>\n"),
        ],
        *[
            (None, 0, "assistant", "b"),
            (None, 0, "user", "z"),
            (None, 0, "assistant", "a"),
        ],
    ]
    conversations = collect_conversation_parts(
        repair_and_render(with_clashing_columns(make_turns_df(spark, rows)))
    )
    bodies = ["hi", "< |im_end|>\n", "", long_text]
    assert extract_messages(conversations[1]) == list(
        zip(["user", "assistant"] * 2, bodies)
    )
    assert extract_messages(conversations[None]) == [
        ("user", "z"),
        ("assistant", "a\n\nb"),
    ]


def test_handles_empty_table(spark):
    assert collect_rows(repair_and_render(make_turns_df(spark, []))) == []
