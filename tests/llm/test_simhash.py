"""Tests that SimHash fingerprints and groups match a brute-force, all-pairs reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from homesift.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_similar_fingerprint_pairs,
    with_simhash_groups,
)
from tests.helpers import create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)


@given(st.text("aB É\t\n\v\x1c\xa0🏠"), st.integers(1, 4))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, shingle_size):
    assert compute_fingerprint(text.encode(), shingle_size) == plain.simhash(
        text, shingle_size
    )


def test_shingles_span_chunk_boundaries_in_long_text():
    text = " ".join(letter * 150_000 for letter in "abcdefg") + " " * 600_000 + "h"
    assert compute_fingerprint(text.encode(), 3) == plain.simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_similar_pairs_yield_same_components_as_brute_force(spark, max_distance):
    rng, values = Random(1), {0, 2**64 - 1}
    while len(values) < 60:
        bits_to_flip = rng.sample(
            [0, 1, 2, 3, 20, 21, 22, 40, 41, 61, 62, 63], rng.randint(1, 5)
        )
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in bits_to_flip))
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints = create_df(
        spark, {"fingerprint": "bigint"}, ({"fingerprint": value} for value in signed)
    )
    edges = {
        (a % 2**64, b % 2**64)
        for a, b in find_similar_fingerprint_pairs(fingerprints, max_distance).collect()
    }

    def is_within_distance(a: int, b: int) -> bool:
        return (a ^ b).bit_count() <= max_distance

    assert all(is_within_distance(*edge) for edge in edges)
    actual = plain.find_connected_components(
        values, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == plain.find_connected_components(values, is_within_distance)


@pytest.mark.usefixtures("at_any_scale")
def test_groups_match_brute_force_for_successive_edits_and_many_duplicates(spark):
    rng = Random(2)
    words = generate_prose(rng, 400).split()
    texts = [generate_prose(rng, 30)] * 70 + [
        generate_prose(rng, n) for n in range(1, 20)
    ]
    for _ in range(25):
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    expected = plain.cluster_simhashes(fingerprints)
    actual = collect_rows(with_simhash_groups(make_documents_df(spark, texts)))
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    assert {row["doc_id"]: row["component_id"] for row in actual} == expected
    assert {row["doc_id"] for row in actual if row["kept"]} == set(expected.values())


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, "a b c"),
        (4, "A  B\nc"),
        (4, "A  B\nc"),
        (4, "other"),
        (6, None),
        (5, " "),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [*rows, (None, "alone")]))
    grouped = collect_rows(with_simhash_groups(docs))
    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert_clashing_columns_preserved(grouped, "fingerprint", "Kept")
    assert_clashing_columns_preserved(deduplicated)
    assert len(grouped) == 7
    expected_groups = {
        "a b c": 4,
        "A  B\nc": 4,
        "other": 4,
        None: 5,
        " ": 5,
        "alone": None,
    }
    assert {row["text"]: row["component_id"] for row in grouped} == expected_groups
    assert sorted(row["text"] for row in deduplicated) == [
        " ",
        "A  B\nc",
        "alone",
        "other",
    ]


@pytest.mark.usefixtures("at_any_scale")
def test_deduplicates_rows_with_same_id_and_text(spark):
    docs = make_documents_df(
        spark, [(None, None)] * 90 + [(1, "a b c")] * 90 + [(2, "a b c"), (3, "d")]
    )
    deduplicated = drop_near_duplicates(docs).sort("doc_id").collect()
    assert deduplicated == [(None, None), (1, "a b c"), (3, "d")]


def test_handles_empty_input(spark):
    assert collect_rows(with_simhash_groups(make_documents_df(spark, {}))) == []
