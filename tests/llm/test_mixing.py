"""Test that fitted sampling rates meet feasible targets and minimise loss for infeasible ones."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from homesift.llm.domains import train_domain_classifier
from homesift.llm.mixing import (
    MixtureConfig,
    fit_rates,
    resample_by_domain,
    with_mixing_rates,
)
from tests.helpers import create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)

SYLLABLES_BY_DOMAIN = {
    "north": "ka lo mi",
    "south": "zu ve xo",
    "it's west": "bra dre fli",
}
DOMAINS = list(SYLLABLES_BY_DOMAIN)
LABELLED_SCHEMA = {"text": "string", "domain": "string"}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    rows = [
        {
            "text": generate_prose(rng, 200, SYLLABLES_BY_DOMAIN[domain]),
            "domain": domain,
        }
        for domain in DOMAINS * 20
    ]
    rows += [
        {"text": None, "domain": "north"},
        {"text": "ka", "domain": None},
        {"domain": "east"},
    ]
    return train_domain_classifier(create_df(spark, LABELLED_SCHEMA, rows), DOMAINS)


def fit_sampling_rates(
    spark, shares: np.ndarray, token_counts: np.ndarray, mixture: MixtureConfig
) -> np.ndarray:
    share_columns = [f"share_{n}" for n in range(len(DOMAINS))]
    schema = {
        "id": "int",
        "n_rows": "int",
        "n_tokens": "int",
        **dict.fromkeys(share_columns, "double"),
    }
    values = (
        (n, 1, n_tokens, *row)
        for n, (n_tokens, row) in enumerate(zip(token_counts, shares))
    )
    shares_df = create_df(spark, schema, (dict(zip(schema, row)) for row in values))
    return np.array(
        [
            row["rate"]
            for row in collect_rows(fit_rates(shares_df, DOMAINS, mixture).sort("id"))
        ]
    )


def test_classifies_unseen_texts_and_meets_mixture_targets(spark, classifier):
    rng = Random(2)
    true_domains = dict(enumerate(rng.choices(DOMAINS, weights=[7, 2, 1], k=900)))
    texts = {
        n: generate_prose(rng, rng.randint(20, 60), SYLLABLES_BY_DOMAIN[domain])
        for n, domain in true_domains.items()
    }
    weights = dict(zip(DOMAINS, [0.3, 0.45, 0.25]))
    rows = collect_rows(
        with_mixing_rates(
            make_documents_df(spark, texts), classifier, MixtureConfig(weights)
        )
    )

    assert {
        r["doc_id"]: max(r["posteriors"], key=lambda pair: pair[1])[0] for r in rows
    } == true_domains
    assert all(row["n_tokens"] == len(row["text"].split()) for row in rows)
    assert all(
        0 <= row["rate"] <= 4 and abs(row["n_copies"] - row["rate"]) < 1 for row in rows
    )
    total_tokens = sum(row["n_tokens"] for row in rows)
    for domain, weight in weights.items():
        token_shares = np.array(
            [
                row["n_tokens"] * dict(row["posteriors"])[domain] / total_tokens
                for row in rows
            ]
        )
        assert token_shares @ [row["rate"] for row in rows] == pytest.approx(
            weight, abs=1e-4
        )
        assert token_shares @ [row["n_copies"] for row in rows] == pytest.approx(
            weight, abs=0.05
        )


def test_rates_meet_targets_with_soft_domain_memberships(spark):
    rng = np.random.default_rng(3)
    shares = rng.dirichlet([1.5, 0.7, 0.5], 300)
    token_counts = rng.integers(1, 500, 300)
    mixture = MixtureConfig(dict.fromkeys(DOMAINS, 1), tolerance=1e-3)
    rates = fit_sampling_rates(spark, shares, token_counts, mixture)
    assert 0 <= rates.min() < 1 < rates.max() <= 4
    assert (rates * token_counts) @ shares / token_counts.sum() == pytest.approx(
        [1 / 3] * 3, abs=2e-3
    )


def test_loss_for_infeasible_targets_is_no_worse_than_grid_search(spark):
    shares = np.array([[0.9, 0.1, 0], [0.5, 0.3, 0.2], [0.2, 0, 0.8]])
    token_counts = np.array([500, 200, 100])
    targets = np.array([0, 400, 400])
    mixture = MixtureConfig(
        dict(zip(DOMAINS, [0, 1, 1])), max_rate=2, n_tokens=800, tolerance=1e-3
    )

    def compute_loss(rates: np.ndarray) -> np.ndarray:
        return (
            ((rates * token_counts) @ shares - targets) ** 2 / (token_counts @ shares)
        ).sum(axis=-1)

    grid = np.stack(np.meshgrid(*[np.linspace(0, 2, 41)] * 3), axis=-1)
    assert (
        compute_loss(fit_sampling_rates(spark, shares, token_counts, mixture))
        <= compute_loss(grid).min() * 1.001
    )


def test_mixture_size_is_not_limited_by_smallest_domain():
    mixture = MixtureConfig({"a": 1, "b": 1, "absent": 2}, max_rate=2)
    assert mixture.targets(["a", "b", "absent", "other"], [900, 100, 0, 50]) == [
        525,
        525,
        0,
        0,
    ]
    assert mixture.targets(["a", "b", "absent"], [600, 400, 0]) == [500, 500, 0]


def test_domain_shortfall_is_reported_without_affecting_other_domains(
    spark, classifier
):
    rng, fit_reports = Random(4), []
    true_domains = dict(
        enumerate([*[DOMAINS[0]] * 600, *[DOMAINS[1]] * 397, *[DOMAINS[2]] * 3])
    )
    docs = make_documents_df(
        spark,
        {
            n: generate_prose(rng, 50, SYLLABLES_BY_DOMAIN[domain])
            for n, domain in true_domains.items()
        },
    )
    mixture = MixtureConfig(
        dict(zip(DOMAINS, [0.5, 0.4, 0.1])), max_rate=1, corpus_share=0.8
    )
    resampled_rows = collect_rows(
        resample_by_domain(docs, classifier, mixture, fit_reports.append)
    )
    domain_counts = Counter(true_domains[row["doc_id"]] for row in resampled_rows)
    assert domain_counts == pytest.approx(dict(zip(DOMAINS, [400, 320, 3])), rel=0.1)
    [report] = fit_reports
    assert report.shortfalls == pytest.approx({DOMAINS[2]: 77 * 50}, rel=1e-3)
    assert report.residual == pytest.approx(77 / 800, rel=1e-3)


def test_fit_raises_if_not_converged_within_max_steps(spark):
    shares = np.random.default_rng(3).dirichlet([1.5, 0.7, 0.5], 300)
    with pytest.raises(ArithmeticError, match="did not converge.*residual"):
        fit_sampling_rates(
            spark,
            shares,
            np.full(300, 10),
            MixtureConfig(dict.fromkeys(DOMAINS, 1), max_steps=2),
        )


def test_posteriors_and_totals_match_reference_classifier_and_solver(spark):
    rng = Random(5)
    examples = [
        (domain, generate_prose(rng, 80, SYLLABLES_BY_DOMAIN[domain]))
        for domain in [*DOMAINS * 4, DOMAINS[0]]
    ]
    words = " ".join(text for _, text in examples).split()
    texts = [" ".join(rng.choices([*words, "unseen"], k=1 + n % 9)) for n in range(99)]
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        ({"domain": domain, "text": text} for domain, text in examples),
    )
    mixture = MixtureConfig(dict(zip(DOMAINS, [0.1, 0.2, 0.7])), max_rate=1.5)
    rates_df = with_mixing_rates(
        make_documents_df(spark, enumerate(texts)),
        train_domain_classifier(labelled_df, DOMAINS),
        mixture,
    )
    rows = collect_rows(rates_df.sort("doc_id"))

    expected_posteriors = np.array(
        [plain.compute_posteriors(examples, DOMAINS, text) for text in texts]
    )
    actual_posteriors = np.array(
        [[share for _, share in row["posteriors"]] for row in rows]
    )
    assert actual_posteriors == pytest.approx(expected_posteriors, abs=2e-3)
    domain_tokens = expected_posteriors * [[len(text.split())] for text in texts]
    expected_rates = plain.fit_least_squares_rates(
        domain_tokens, domain_tokens.sum() * np.array([0.1, 0.2, 0.7]), 1.5
    )
    assert [row["rate"] for row in rows] @ domain_tokens == pytest.approx(
        expected_rates @ domain_tokens, rel=0.01
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, classifier):
    north_text = "ka lo mi ka " * 50_000
    south_text = "zu ve xo zu " * 50_000
    rows = [(1, north_text)] * 3 + [(None, south_text), (2, None), (2, " \n")]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    mixture = MixtureConfig({"north": 1, "south": 1}, n_tokens=1_200_000)
    rate_rows, resampled_rows = (
        collect_rows(transform(docs, classifier, mixture))
        for transform in (with_mixing_rates, resample_by_domain)
    )
    assert_clashing_columns_preserved(rate_rows, "RATE")
    assert_clashing_columns_preserved(resampled_rows)
    null_result, blank_result, *other_results = sorted(
        (row["n_tokens"], round(row["rate"], 3)) for row in rate_rows
    )
    assert other_results == [(200_000, 1)] * 3 + [(200_000, 3)]
    assert (0, 1) < null_result == blank_result < (0, 3)
    counts = Counter(row["doc_id"] for row in resampled_rows)
    assert (counts[1], counts[None]) == (3, 3)


def test_handles_empty_tables(spark, classifier):
    mixture = MixtureConfig(dict.fromkeys(DOMAINS, 1))
    assert (
        collect_rows(
            resample_by_domain(make_documents_df(spark, {}), classifier, mixture)
        )
        == []
    )
    untrained_classifier = train_domain_classifier(
        create_df(spark, LABELLED_SCHEMA, []), DOMAINS
    )
    [row] = collect_rows(
        with_mixing_rates(
            make_documents_df(spark, {1: "ka lo mi"}), untrained_classifier, mixture
        )
    )
    assert (row["rate"], dict(row["posteriors"])) == (1, dict.fromkeys(DOMAINS, 1 / 3))
