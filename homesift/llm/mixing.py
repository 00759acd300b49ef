"""Mixing a corpus to target weights when a document may belong to several domains in part.

A document with ``n`` tokens, the posteriors ``p`` and the rate ``r`` is expected to add ``r n
p[d]`` tokens to each domain ``d``. The rates are fitted so that these totals meet the targets, by
least squares with one unknown per document. Everything runs in built-in functions.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from homesift.functions.sql import quote, with_columns
from homesift.llm.columns import (
    filter_with_late_materialization,
    join_on_doc_key,
    with_doc_key,
    restore_passthrough_columns,
)
from homesift.llm.domains import DomainClassifier, hash_to_uniform
from homesift.operators.skew import checkpoint_with_aggregates

_log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class MixtureConfig:
    """What is asked of a mix.

    ``weights`` are the domains' relative shares of the tokens; a domain that it omits gets none. No
    document is used more than ``max_rate`` times on average. ``n_tokens`` is the size of the mix.
    By default it is the ``corpus_share`` of the corpus's tokens. A domain without any tokens is
    left out. One that has too few gives what it can and falls short, and costs the others nothing.

    The fit ends when the totals are within ``tolerance`` of the mix's size from their targets, or
    can come no nearer. If that takes more than ``max_steps``, it fails.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    n_tokens: int | None = None
    corpus_share: float = 1.0
    seed: int = 0
    tolerance: float = 1e-4
    max_steps: int = 1000

    def __post_init__(self) -> None:
        if (
            min(self.weights.values()) < 0
            or sum(self.weights.values()) <= 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                "Weights can't be negative. Their sum and max_rate must be positive."
            )

    def targets(self, domains: Sequence[str], supplies: Sequence[float]) -> list[float]:
        """The number of tokens wanted from each domain, given how many it has."""
        if unknown := self.weights.keys() - set(domains):
            raise ValueError(
                f"The classifier does not know the domains {sorted(unknown)}."
            )
        weights = [
            self.weights.get(name, 0) * (has >= 1)
            for name, has in zip(domains, supplies)
        ]
        shares = [weight / (sum(weights) or 1) for weight in weights]
        size = (
            self.corpus_share * sum(supplies)
            if self.n_tokens is None
            else self.n_tokens
        )
        return [share * size for share in shares]


class FitMetrics(NamedTuple):
    """How near the rates came to the targets. All amounts are expected tokens."""

    n_steps: int
    targets: dict[str, float]
    totals: dict[str, float]
    # The largest distance of a total from its target, as a share of the mix's size.
    residual: float
    # What each domain lacks that is short by more than the tolerance.
    shortfalls: dict[str, float]


def log_fit_metrics(fit: FitMetrics) -> None:
    """Report a fit, with a warning if any domain falls short."""
    level = logging.WARNING if fit.shortfalls else logging.INFO
    short = {name: round(n_tokens) for name, n_tokens in fit.shortfalls.items()}
    message = (
        "Fitted the mix in %d steps to a residual of %.2g. Tokens short of target: %s"
    )
    _log.log(level, message, fit.n_steps, fit.residual, short)


FitCallback = Callable[[FitMetrics], None]


def with_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig,
    report: FitCallback = log_fit_metrics,
) -> DataFrame:
    """Add ``n_tokens``, the map ``posteriors``, the fitted ``rate``, and ``n_copies``.

    ``n_copies`` is the rate rounded up or down by a hash of the document, so that it is the rate on
    average. Tokens are the runs between white space. ``report`` is told how well the rates fit.

    A null or blank text has no tokens, and the priors for posteriors. A text of any length counts
    whole. Rows with equal id and text each count, and get equal results. A null id is an id like
    any other. Other columns are carried along, unless a result has their name. No rows give none.
    """
    shares = ", ".join(
        f"{quote(name)}, share_{n}" for n, name in enumerate(classifier.domains)
    )
    results = {"n_tokens": "n_tokens", "posteriors": f"map({shares})"}
    work = with_doc_key(docs)
    rated = join_on_doc_key(
        work, _compute_mixing_rates(work, classifier, mixture, report)
    )
    return restore_passthrough_columns(
        rated, docs, **results, rate="rate", n_copies="n_copies"
    )


def resample_by_domain(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig,
    report: FitCallback = log_fit_metrics,
) -> DataFrame:
    """Each row as many times as ``with_mixing_rates`` says, with its columns unchanged."""
    work = with_doc_key(docs)
    used = _compute_mixing_rates(work, classifier, mixture, report).filter(
        "n_copies > 0"
    )
    if mixture.max_rate <= 1:
        return restore_passthrough_columns(
            filter_with_late_materialization(
                work, lambda rows: join_on_doc_key(rows, used)
            ),
            docs,
        )
    rated = join_on_doc_key(work, used)
    return restore_passthrough_columns(
        with_columns(rated, copy="explode(array_repeat(true, n_copies))"), docs
    )


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    mixture: MixtureConfig,
    report: FitCallback = log_fit_metrics,
) -> DataFrame:
    """Add a ``rate`` to rows of ``n_rows``, ``n_tokens`` and the ``share_<n>`` of each domain.

    This is accelerated projected gradient descent (Beck and Teboulle, 2009) from equal rates. The
    loss is the sum over the domains of ``(total - target)² / supply``. Weighted so, and with each
    document's step divided by its tokens, a step of 1 never overshoots. A step is one pass over the
    rows without a shuffle, and only one total per domain leaves the executors.
    """
    numbers = range(len(domains))
    sums = [f"coalesce(sum(rate * n_rows * n_tokens * share_{n}), 0D)" for n in numbers]
    rows, supplies = checkpoint_with_aggregates(
        with_columns(memberships, rate="1D"), *sums
    )
    targets = mixture.targets(domains, supplies)
    slack = mixture.tolerance * sum(targets)

    start = float(
        min(sum(targets) / sum(supplies) if sum(supplies) else 1, mixture.max_rate)
    )
    rows = with_columns(rows, rate=f"{start!r}D", last_rate=f"{start!r}D")
    totals = last_totals = [start * supply for supply in supplies]
    streak = step_no = 0
    while _max_abs_diff(totals, targets) > slack:
        if step_no == mixture.max_steps:
            fit = _build_fit_metrics(step_no, domains, targets, totals, slack)
            raise ArithmeticError(f"The mixing rates did not converge: {fit}")
        step_no += 1
        momentum = streak / (streak + 3)
        ahead = [
            now + momentum * (now - last) for now, last in zip(totals, last_totals)
        ]
        slopes = [
            (a - b) / max(supply, 1) for a, b, supply in zip(ahead, targets, supplies)
        ]
        gradient = " + ".join(
            f"share_{n} * {slope:.12f}D" for n, slope in enumerate(slopes)
        )
        moved = f"rate + {momentum!r}D * (rate - last_rate) - ({gradient})"
        projected = f"least(greatest({moved}, 0D), double('{mixture.max_rate}'))"
        rows = with_columns(rows, rate=projected, last_rate="rate")

        last_totals = totals
        if step_no % _CHECKPOINT_INTERVAL:
            totals = list(rows.selectExpr(*sums).first())
        else:
            rows, totals = checkpoint_with_aggregates(rows, *sums)
        is_still = _max_abs_diff(totals, last_totals) <= slack / 10
        if is_still and not streak:
            break
        is_worse = _loss(totals, targets, supplies) > _loss(
            last_totals, targets, supplies
        )
        streak = 0 if is_still or is_worse else streak + 1
    report(_build_fit_metrics(step_no, domains, targets, totals, slack))
    return rows.drop("last_rate")


def _build_fit_metrics(
    n_steps: int,
    domains: Sequence[str],
    targets: list[float],
    totals: list[float],
    slack: float,
) -> FitMetrics:
    wanted = dict(zip(domains, targets))
    reached = dict(zip(domains, totals))
    short = {
        name: gap for name in domains if (gap := wanted[name] - reached[name]) > slack
    }
    return FitMetrics(
        n_steps,
        wanted,
        reached,
        _max_abs_diff(totals, targets) / (sum(targets) or 1),
        short,
    )


def _compute_mixing_rates(
    work: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig,
    report: FitCallback,
) -> DataFrame:
    # Plain columns are grouped faster than a struct, which counts with a row for every token.
    fields = work.select("doc_key.*").columns
    memberships = classifier.memberships(work.select("doc_key.*", "text"), fields)
    memberships = with_columns(
        memberships, doc_key=f"struct({', '.join(fields)})"
    ).drop(*fields)
    rated = fit_rates(memberships, classifier.domains, mixture, report)
    chance = hash_to_uniform("doc_key", str(mixture.seed))
    return with_columns(rated, n_copies=f"int(floor(rate + {chance}))")


def _max_abs_diff(totals: Sequence[float], others: Sequence[float]) -> float:
    return max(abs(total - other) for total, other in zip(totals, others))


def _loss(
    totals: Sequence[float], targets: Sequence[float], supplies: Sequence[float]
) -> float:
    return sum(
        (a - b) ** 2 / max(supply, 1) for a, b, supply in zip(totals, targets, supplies)
    )
