"""A naive Bayes classifier of texts into domains, trained and applied with built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from homesift.functions.sql import exprs, quote_all, with_columns
from homesift.operators.skew import checkpoint_with_aggregates

# Tokens are hashed into this many features, which bounds the table of weights that is broadcast.
_N_FEATURES = 1 << 16
# Weights are whole thousandths, so that their sums don't depend on the order of addition.
_FIXED_POINT_SCALE = 1000
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """The log prior of each domain, and the table of each ``feature``'s ``weight_<n>`` for it."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def memberships(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """For each value of ``keys``, which must determine ``text``: how its text is made up.

        That is ``n_rows``, the text's ``n_tokens``, and its posterior ``share_<n>`` of each domain.
        Tokens are not independent as naive Bayes has it, so their evidence is divided by the root
        of their number. A text that mixes domains then belongs to each of them in part.
        """
        numbers = range(len(self.domains))
        sums = (
            _tokenize(texts, *keys)
            .join(broadcast(self.weights), "feature", "left")
            .groupBy(*keys)
            .agg(
                *exprs(
                    "count_if(token_no = 0) AS n_rows", "count(feature) AS n_tokens"
                ),
                *exprs(
                    *(f"coalesce(sum(weight_{n}), 0) AS evidence_{n}" for n in numbers)
                ),
            )
        )
        damping = (
            f"({_FIXED_POINT_SCALE} * n_rows * sqrt(greatest(n_tokens / n_rows, 1)))"
        )
        logits = ", ".join(
            f"{self.log_priors[n]!r}D + evidence_{n} / {damping}" for n in numbers
        )
        odds = {f"odds_{n}": f"exp(logits[{n}] - array_max(logits))" for n in numbers}
        return with_columns(
            with_columns(sums, logits=f"array({logits})"), **odds
        ).selectExpr(
            *keys,
            "n_rows",
            "n_tokens DIV n_rows AS n_tokens",
            *(f"odds_{n} / ({' + '.join(odds)}) AS share_{n}" for n in numbers),
        )


def train_domain_classifier(
    labelled: DataFrame, domains: Sequence[str], max_examples: int = 20_000
) -> DomainClassifier:
    """Learn the ``domains`` from a table of ``text`` and ``domain``.

    It learns from about ``max_examples`` rows at most, chosen by a hash, and equally many of each
    domain that has enough. Rows of other or null domains are ignored. A domain without any example
    gets no share of any text, unless all are without, in which case they share every text equally.
    """
    numbers = range(len(domains))
    domain_no = (
        f"array_position(array({quote_all(domains)}), CAST(domain AS string)) - 1"
    )
    examples = labelled.selectExpr("text", f"int({domain_no}) AS domain_no").filter(
        "domain_no >= 0"
    )
    sizes = dict(map(tuple, examples.groupBy("domain_no").count().collect()))
    shares = ", ".join(
        f"{max_examples / len(domains) / sizes.get(n, 1)!r}D" for n in numbers
    )
    chosen = examples.filter(f"{hash_to_uniform('text')} < array({shares})[domain_no]")

    counts = (
        _tokenize(chosen, "domain_no")
        .filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(*exprs(*(f"count_if(domain_no = {n}) AS count_{n}" for n in numbers)))
    )
    counts, totals = checkpoint_with_aggregates(
        counts, *(f"coalesce(sum(count_{n}), 0)" for n in numbers)
    )
    # Smoothing in proportion to a domain's size keeps a rare token from favouring small domains.
    floor = _SMOOTHING * len(domains) / max(sum(totals), 1)
    weights = (
        f"bigint({_FIXED_POINT_SCALE} * ln(count_{n} / {max(total, 1)} + {floor!r}D)) AS weight_{n}"
        for n, total in enumerate(totals)
    )
    log_priors = (
        log(sizes[n] / sum(sizes.values())) if n in sizes else -1e9 for n in numbers
    )
    table = counts.selectExpr("feature", *weights)
    return DomainClassifier(tuple(domains), tuple(log_priors), table)


def hash_to_uniform(*values: str) -> str:
    """A number from 0 up to 1 that looks random, but is determined by the values."""
    return (
        f"shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {float(1 << 53)!r}D"
    )


def _tokenize(texts: DataFrame, *keys: str) -> DataFrame:
    """The runs between white space. Every text has a row 0, whose ``feature`` may be null."""
    words = r"split(coalesce(text, ''), '\\s+')"
    return texts.selectExpr(
        *keys, f"posexplode({words}) AS (token_no, token)"
    ).selectExpr(
        *keys,
        "token_no",
        f"if(token = '', NULL, xxhash64(token) & {_N_FEATURES - 1}) AS feature",
    )
