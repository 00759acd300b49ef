"""Test that ball tree rankings match brute-force scoring. All texts are synthetic."""

from math import isqrt
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homesift.llm import ball_tree
from homesift.llm.ball_tree import BallTree, SparseRows
from homesift.llm.lexical_search import Bm25, rank_documents
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import make_documents_df, generate_prose, with_clashing_columns


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows((matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0])


def search_with_tree(
    rows: np.ndarray, queries: np.ndarray, k: int, leaf_size: int
) -> list[tuple]:
    tree = BallTree(to_sparse_rows(rows), rows.shape[1], leaf_size)
    return list(zip(*tree.search(to_sparse_rows(queries), k).pairs()))


def search_brute_force(rows: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    return [
        (query, row, scores[row])
        for query, scores in enumerate(queries @ rows.T)
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row] > 0
    ]


def make_benchmark_df(spark, items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return create_df(spark, {"item_id": "string", "text": "string"}, rows)


@pytest.fixture
def opened_leaves(monkeypatch) -> list[int]:
    """Record the number of leaves scored at each search step."""
    counts, score_fn = [], BallTree._scores
    monkeypatch.setattr(
        BallTree,
        "_scores",
        lambda *args: counts.append(len(args[-1])) or score_fn(*args),
    )
    return counts


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32), st.sampled_from([1, 3, 10**6]), st.sampled_from([1, 2, 16])
)
def test_tree_search_matches_brute_force_including_ties(seed, max_value, leaf_size):
    rng = np.random.default_rng(seed)
    n_terms = rng.choice([1, 2, 30])
    density = rng.choice([0.1, 1])
    k = rng.choice([1, 7])

    def generate_matrix(n_rows: int) -> np.ndarray:
        values = rng.integers(0, max_value + 1, (n_rows, n_terms))
        return values * (rng.random(values.shape) < density)

    rows = generate_matrix(rng.choice([0, 1, 17, 150]))
    queries = generate_matrix(rng.choice([0, 9]))
    assert search_with_tree(rows, queries, k, leaf_size) == search_brute_force(
        rows, queries, k
    )


def test_tree_search_prunes_leaves_for_dense_rows(opened_leaves):
    rng = np.random.default_rng(1)
    centres = rng.integers(1, 10**6, (64, 20))
    rows = centres[rng.integers(64, size=4096)] + rng.integers(0, 10**4, (4096, 20))
    queries = rng.integers(1, 9000, (300, 20))
    assert search_with_tree(rows, queries, 10, 16) == search_brute_force(
        rows, queries, 10
    )
    assert sum(opened_leaves) < 0.3 * len(queries) * 4096 / 16


def test_tree_search_prunes_leaves_for_duplicate_rows(opened_leaves):
    rows = np.tile([5, 7], (4096, 1))
    assert search_with_tree(rows, rows[:1], 10, 16) == search_brute_force(
        rows, rows[:1], 10
    )
    assert sum(opened_leaves) < 0.3 * 4096 / 16


def test_ceil_sqrt_never_rounds_down():
    values = [
        root * root + offset
        for root in (0, 1, 2**26 + 1, 3 * 10**9)
        for offset in (0, 1, 2)
    ]
    roots = ball_tree._ceil_sqrt(np.array(values))
    assert list(roots) == [isqrt(value - 1) + 1 if value else 0 for value in values]


@pytest.mark.usefixtures("at_any_scale")
def test_tiled_rankings_match_brute_force_on_edge_case_corpus(spark):
    rng = Random(2)
    texts = [generate_prose(rng, rng.choice([1, 5, 80])) for _ in range(200)]
    texts += [texts[0]] * 100 + [
        None,
        "",
        "?!",
        "Éa_B2 éa\0b2",
        "word " * 300_000 + "The End",
    ]
    docs = [
        *enumerate(texts),
        (7, texts[7]),
        (7, "the end"),
        (None, "the end"),
        (999, "the end"),
    ]
    items = [(f"item {n}", generate_prose(rng, 12)) for n in range(30)]
    items += [
        ("copy", texts[0]),
        ("none", None),
        ("blank", " "),
        ("absent", "zzz"),
        items[0],
    ]
    items += [(None, "END the END"), ("two", "Éa"), ("two", "b2 word")]

    input_dfs = map(
        with_clashing_columns,
        (make_documents_df(spark, docs), make_benchmark_df(spark, items)),
    )
    ranked_df = rank_documents(
        *input_dfs, k=12, scoring=Bm25(12, 75), leaf_size=4, tile_terms=300
    )
    assert_same_rows(
        collect_rows(ranked_df), plain.rank_by_bm25(docs, items, 12, 12, 75)
    )


def test_term_in_every_document_has_zero_weight(spark):
    docs = make_documents_df(spark, enumerate(["same"] * 600))
    assert (
        collect_rows(rank_documents(docs, make_benchmark_df(spark, [("a", "same")])))
        == []
    )


def test_handles_empty_tables(spark):
    for docs, items in (({}, [("a", "word")]), ({1: "word"}, [])):
        assert (
            collect_rows(
                rank_documents(
                    make_documents_df(spark, docs), make_benchmark_df(spark, items)
                )
            )
            == []
        )
