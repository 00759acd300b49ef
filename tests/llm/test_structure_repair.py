"""Tests that the parser finds minimum-cost repairs. All chat turns are synthetic."""

import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from homesift.llm.role_grammar import (
    ALTERNATING_RULES,
    START_STATE,
    EditCosts,
    RoleGrammar,
    Token,
    compose_transfers,
    find_boundary_states,
)
from homesift.llm.structure_repair import build_repair_reports, repair_structure
from tests.helpers import create_df, collect_rows
from tests.llm import plain_repair
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
GRAMMAR_WITH_TOOLS = {
    **ALTERNATING_RULES,
    "Exchange": ["user assistant", "Exchange tool assistant"],
}


def make_tokens(initials, defects):
    pairs = zip(initials, defects)
    return [
        Token(initial, defect == "blank", defect == "truncated")
        for initial, defect in pairs
    ]


def parse_tokens(grammar, tokens):
    return grammar.repairs(tokens, START_STATE, is_last=True)[grammar.accepting]


def generate_random_turns(rng, n_rows):
    roles = ["user", "assistant"] * 3 + ["system", "agent", "tool", "User", "", None]
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "Yes.",
        "Yes. \n",
        "Yes",
        "\xa0",
        "Why?",
        "Go!\u2028",
    ]
    return [
        (
            rng.choice([None, *range(-2, 2 * n_rows)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {rng.random()}."] * 12]),
        )
        for _ in range(n_rows)
    ]


def make_conversations_df(spark, chats):
    rows = [
        dict(zip(TURNS_SCHEMA, (conv_id, *turn)))
        for conv_id in chats
        for turn in chats[conv_id]
    ]
    Random(0).shuffle(rows)
    return create_df(spark, TURNS_SCHEMA, rows).repartition(3)


def test_cost_and_audit_are_minimal_for_all_sequences_up_to_four_rows():
    grammar = RoleGrammar()
    token_types = [*product("sua ", [None, "truncated"]), ("u", "blank")]
    for n_rows in range(5):
        for rows in product(token_types, repeat=n_rows):
            initials, defects = zip(*rows) if rows else ((), ())
            expected = plain_repair.find_min_cost_alignment(
                initials, defects, plain_repair.generate_alternating_sequences(n_rows)
            )
            assert parse_tokens(grammar, make_tokens(initials, defects)) == expected


def test_custom_grammar_allows_tool_calls():
    grammar = RoleGrammar(GRAMMAR_WITH_TOOLS, ["user", "assistant", "tool"])
    rng = Random(1)
    assert grammar.legal_pairs() == {"su", "ua", "au", "at", "ta"}
    sequences = (
        "".join(roles) for n in range(8) for roles in product("suat", repeat=n)
    )
    valid_sequences = list(filter(re.compile("(s?(ua(ta)*)+)?").fullmatch, sequences))
    for _ in range(200):
        initials = rng.choices("suat ", k=3)
        defects = rng.choices([None, None, "blank"], k=3)
        expected = plain_repair.find_min_cost_alignment(
            initials, defects, valid_sequences, given="uat"
        )
        assert parse_tokens(grammar, make_tokens(initials, defects)) == expected


def test_edit_costs_determine_selected_repair():
    tokens = make_tokens("uua", [None] * 3)
    assert parse_tokens(RoleGrammar(), tokens).audit == "KIKK"
    assert parse_tokens(RoleGrammar(costs=EditCosts(delete=1)), tokens).audit == "DKK"


@pytest.mark.parametrize(
    "rules",
    [
        {"Chat": ["", "user assistant Chat"]},
        {"Chat": ["", "user Chat assistant"]},
        {"Chat": ["Nothing Chat user", "assistant"], "Nothing": [""]},
        {"Chat": ["system user assistant"]},
        {"Chat": ["user assistant agent"]},
    ],
)
def test_rejects_merge_unsafe_or_unsatisfiable_grammar(rules):
    with pytest.raises(ValueError):
        RoleGrammar(rules)


@pytest.mark.parametrize("rules", [ALTERNATING_RULES, GRAMMAR_WITH_TOOLS])
def test_chunked_parse_matches_full_parse(rules):
    roles = ["user", "assistant", *(["tool"] if rules is GRAMMAR_WITH_TOOLS else [])]
    grammar = RoleGrammar(rules, roles)
    rng = Random(2)
    for _ in range(150):
        defects = rng.choices([None, None, "blank", "truncated"], k=24)
        tokens, size = make_tokens(rng.choices("suuaat ", k=24), defects), rng.choice(
            [1, 3, 8]
        )
        chunks = [
            (tokens[start : start + size], start + size == 24)
            for start in range(0, 24, size)
        ]
        transfers = [grammar.transfer(*chunk) for chunk in chunks]
        boundary_states = find_boundary_states(
            transfers, START_STATE, grammar.accepting
        )
        costs, audits, initials = zip(
            *(
                grammar.repairs(rows, start_state, is_last)[end_state]
                for (rows, is_last), start_state, end_state in zip(
                    chunks, boundary_states, boundary_states[1:]
                )
            )
        )
        assert (sum(costs), "".join(audits), "".join(initials)) == parse_tokens(
            grammar, tokens
        )
        assert compose_transfers(transfers)[START_STATE, grammar.accepting].cost == sum(
            costs
        )


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_malformed_conversations_match_brute_force_across_part_sizes(
    spark, at_any_scale, part_turns
):
    rng = Random(3)
    chats = {
        conv_id: generate_random_turns(rng, rng.randint(1, 9))
        for conv_id in [None, *range(80)]
    }
    chats[100] = generate_random_turns(rng, 70)
    chats[101] = [(0, "user", "Again.")] * 40 + [
        (1, "assistant", "word " * 200_000 + "done.")
    ]
    chats[102] = [(None, None, None)] * 7
    turns = with_clashing_columns(make_conversations_df(spark, chats))
    parts = repair_structure(turns, part_turns=part_turns).cache()

    messages = defaultdict(list)
    n_parts = defaultdict(list)
    for part in collect_rows(parts.sort("part")):
        messages[part["conv_id"]] += part["messages"]
        n_parts[part["conv_id"]].append(part["n_parts"])
        assert len(part["audit"].replace("I", "")) <= part_turns
    reports = {
        row.pop("conv_id"): row for row in collect_rows(build_repair_reports(parts))
    }
    parts.unpersist()
    assert reports.keys() == chats.keys()
    for conv_id, rows in chats.items():
        expected = plain_repair.repair_conversation(
            (n, role or "", text or "") for n, role, text in rows
        )
        assert {**reports[conv_id], "messages": messages[conv_id]} == expected
        assert set(n_parts[conv_id]) == {len(n_parts[conv_id])}


def test_typical_conversation_text_is_not_sent_to_python_workers(spark, capsys):
    repair_structure(make_conversations_df(spark, {1: [(0, "user", "Hi.")]})).explain()
    [plan_node] = re.findall(".*(?:Python|Arrow).*", capsys.readouterr().out)
    assert re.findall(r"(?:rows|text)#\d+(\.shape)?", plan_node) == [".shape"]


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            build_repair_reports(repair_structure(make_conversations_df(spark, {})))
        )
        == []
    )
