"""Test that benchmark matching agrees with brute-force search. Benchmark items are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homesift.llm.decontamination import drop_contaminated, with_benchmark_hits
from homesift.llm.wu_manber import PatternSet
from tests.helpers import create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return create_df(spark, {"item_id": "bigint", "text": "string"}, rows)


def collect_benchmark_hits(spark, texts, items, **options):
    hits_df = with_benchmark_hits(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), **options
    )
    return {row.pop("doc_id"): row for row in collect_rows(hits_df.drop("text"))}


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from([b"a", b"\0a", b"abcdefgh"]))
def test_wu_manber_finds_all_matches_for_any_pattern_length(rng, alphabet):
    text = bytes(rng.choices(alphabet, k=rng.choice([0, 5, 700])))
    lengths = rng.choices([1, 2, 7, 8, 9, 20, 40, 300], k=rng.randrange(12))
    source = text + bytes(rng.choices(alphabet, k=400))
    starts = [rng.randrange(len(source) - length) for length in lengths]

    patterns = PatternSet(source, np.array(starts, int), np.array(lengths, int))
    matches = [pair for batch in patterns.search(text) for pair in zip(*batch)]
    assert sorted(matches) == [
        (position, pattern_id)
        for position in range(len(text))
        for pattern_id, (start, length) in enumerate(zip(starts, lengths))
        if text.startswith(source[start : start + length], position)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000, 40])
def test_hits_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(1)
    items = [
        (n, generate_prose(rng, size))
        for n, size in enumerate([3, 9, 10, 11, 30, 30], start=7)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Éa_B2"),
        (4, "ha " * 12),
        items[2],
        (100, items[4][1]),
    ]
    items += [(None, "no id at all"), (8, "a second text")]
    texts = [
        None,
        "",
        "ÉA b2",
        "éa b2",
        "xÉa b2",
        "ha " * 40,
        "No ID, at all",
        "a second\ttext.",
    ]
    for _, item in items[:6] * 8:
        excerpt = item[rng.choice([0, 0, 4]) : len(item) - rng.choice([0, 0, 9])]
        separator = rng.choice([" ", " -- ", "\n"])
        texts.append(f"{generate_prose(rng, 5)} {excerpt.replace(' ', separator)} ka")
    # A match window must not cross a document boundary.
    texts = dict(enumerate([*texts, *["no id", "at all"] * 6]))

    hits = collect_benchmark_hits(spark, texts, items, block_bytes=block_bytes)
    assert hits == plain.find_benchmark_hits(texts, items)
    assert ["100", "11"] in [result["item_ids"] for result in hits.values()]


def test_multiple_blocks_scan_corpus_once_without_checkpoint_or_shuffle(
    spark, monkeypatch, capsys
):
    docs = spark.range(99).selectExpr("id AS doc_id", "'see item ' || id AS text")
    monkeypatch.setattr(type(docs), "checkpoint", None)
    benchmark_df = make_benchmark_df(spark, [(n, f"Item {n}") for n in range(0, 99, 2)])
    clean_df = drop_contaminated(docs, benchmark_df, block_bytes=100)
    clean_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Range"), plan.count("Python"), plan.count("Exchange")) == (
        1,
        1,
        0,
    )
    assert sorted(row["doc_id"] for row in collect_rows(clean_df)) == list(
        range(1, 99, 2)
    )


def test_finds_hit_at_end_of_very_long_text(spark):
    hits = collect_benchmark_hits(
        spark, {1: "word " * 1_000_000 + "The End"}, [(5, "the end")]
    )
    assert list(hits[1].values()) == [1_000_002, [1_000_000, 1_000_001], ["5"]]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(None, "clean"), (1, "a leak"), (1, "clean"), (2, None), (2, None)]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    benchmark_df = make_benchmark_df(spark, [(1, "leak")])
    assert_clashing_columns_preserved(
        collect_rows(with_benchmark_hits(docs, with_clashing_columns(benchmark_df))),
        "hit_words",
    )
    clean_rows = collect_rows(drop_contaminated(docs, benchmark_df))
    assert_clashing_columns_preserved(clean_rows)
    assert sorted(str(row["text"]) for row in clean_rows) == [
        "None",
        "None",
        "clean",
        "clean",
    ]


def test_handles_empty_tables(spark):
    assert collect_benchmark_hits(spark, {}, [(1, "a")]) == {}
    assert collect_benchmark_hits(spark, {1: "a"}, []) == {
        1: {"n_words": 1, "hit_words": [], "item_ids": []}
    }
