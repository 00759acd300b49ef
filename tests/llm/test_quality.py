"""Test that the quality ranker generalises to unseen texts. The junk texts are synthetic."""

from random import Random

import numpy as np
import pytest

from homesift.llm.quality import (
    drop_low_quality,
    fit_ranker,
    sample_labelled_examples,
    train_quality_model,
    with_quality_score,
)
from homesift.llm.text_signals import N_SIGNALS
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)


def labels(spark, pairs):
    rows = ({"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs)
    return create_df(spark, {"doc_id": "bigint", "quality": "int"}, rows)


def generate_texts_with_junk(seed: int) -> dict[int, str]:
    """Generate texts keyed by document ID, corrupting every fourth one."""
    rng = Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:12] * 40,
    ]
    texts = {doc_id: generate_prose(rng, rng.randint(30, 200)) for doc_id in range(240)}
    return {
        n: text if n % 4 else rng.choice(corruptions)(text) for n, text in texts.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    texts = generate_texts_with_junk(1)
    labels_df = labels(spark, ((n, int(n % 4 > 0)) for n in texts))
    return train_quality_model(make_documents_df(spark, texts), labels_df)


def test_ranker_matches_full_batch_gradient_descent():
    rng = np.random.default_rng(1)
    signals = np.zeros((40, N_SIGNALS))
    signals[:, -3:] = values = rng.random((40, 3))
    is_good = values @ [3, -2, 0] + rng.normal(size=40) > 0.5
    pairs = [
        (good, bad)
        for good in range(40)
        for bad in range(40)
        if is_good[good] > is_good[bad]
    ]

    scaled = values / (values.std(axis=0) + 0.02)
    weights = np.zeros(3)
    differences = np.array([scaled[good] - scaled[bad] for good, bad in pairs])
    for _ in range(3000):
        misranking_probs = 1 / (1 + np.exp(differences @ weights))
        weights += misranking_probs @ differences / len(pairs) - 0.01 * weights
    ranker = fit_ranker(signals, np.array(pairs), ridge=0.01)
    assert ranker.strengths(signals) == pytest.approx(scaled @ weights, abs=1e-6)


def test_ranker_recovers_latent_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    signals = np.zeros((500, N_SIGNALS))
    signals[:, -2:] = rng.random((500, 2))
    strengths = 4 * signals[:, -1] - 2 * signals[:, -2]
    a, b = rng.integers(500, size=(2, 20_000))
    prefers_a = rng.random(len(a)) < 1 / (1 + np.exp(strengths[b] - strengths[a]))
    ranker = fit_ranker(signals, np.where(prefers_a, [a, b], [b, a]).T)
    assert (ranker.strengths(signals) - strengths).std() < 0.06


def test_drops_unseen_junk_and_keeps_prose(spark, model):
    texts = generate_texts_with_junk(2)
    filtered_rows = collect_rows(
        drop_low_quality(make_documents_df(spark, texts), model)
    )
    assert sorted(row["doc_id"] for row in filtered_rows) == [n for n in texts if n % 4]


@pytest.mark.parametrize("share", [0, 0.1, 0.5, 1])
def test_threshold_matches_requested_quantile(spark, model, share):
    rows = collect_rows(
        with_quality_score(
            make_documents_df(spark, generate_texts_with_junk(3)),
            model,
            reject_share=share,
        )
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert np.mean([row["score"] < 0.5 for row in rows]) == pytest.approx(
        share, abs=0.01
    )


def test_end_of_very_long_text_affects_score(spark, model):
    clean_text = generate_prose(Random(4), 100_000)
    rows = collect_rows(
        with_quality_score(
            make_documents_df(
                spark, {1: clean_text, 2: clean_text + "$$$ " * 1_000_000}
            ),
            model,
        )
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scores[2] < 0.5 <= scores[1]


def test_sampling_skips_invalid_labels_and_respects_max_examples(spark):
    docs = make_documents_df(
        spark, [*((n, f"text {n}") for n in range(50)), (1, None), (None, "no id")]
    )
    edge_case_labels_df = labels(
        spark, [(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1), (4, 1), (4, 1)]
    )
    assert sample_labelled_examples(docs, edge_case_labels_df).is_good.tolist() == [
        False,
        True,
    ]
    valid_labels_df = with_clashing_columns(
        labels(spark, ((n, n % 2) for n in range(50)))
    )
    assert (
        len(
            sample_labelled_examples(
                with_clashing_columns(docs), valid_labels_df, max_examples=9
            ).signals
        )
        == 9
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    clean_text = generate_prose(Random(5), 90)
    rows = [(None, clean_text), (1, clean_text), (1, clean_text), (2, None), (3, "")]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    rows = collect_rows(with_quality_score(docs, model))
    assert_clashing_columns_preserved(rows, "Score")
    assert_clashing_columns_preserved(collect_rows(drop_low_quality(docs, model)))
    assert (
        len(rows) == 5 and len({(row["text"] or "", row["score"]) for row in rows}) == 2
    )


def test_handles_empty_tables_and_single_class_labels(spark, model):
    assert collect_rows(with_quality_score(make_documents_df(spark, {}), model)) == []
    docs = make_documents_df(spark, {1: "Some text.", 2: "$$$"})
    for pairs in ([], [(1, 0)]):
        rows = collect_rows(
            with_quality_score(docs, train_quality_model(docs, labels(spark, pairs)))
        )
        assert [row["score"] for row in rows] == [0.5, 0.5]
