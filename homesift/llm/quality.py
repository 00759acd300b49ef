"""Document quality scoring with a Bradley-Terry model, thresholded at a corpus quantile.

A text's *strength* is a weighted sum of its features, and one text is preferred to another with
probability ``sigmoid(strength - other_strength)``. Pairwise preferences determine strengths only up
to a constant, so the threshold between good and bad texts is a quantile of all document strengths.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, floor, xxhash64

from homesift.llm.arrays import iter_slices
from homesift.llm.columns import (
    TEXT_BYTES,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from homesift.llm.text_signals import N_SIGNALS, N_SUMMARY_STATS, compute_text_signals
from homesift.operators.positions import (
    POSITION_EXPRS,
    fetch_by_position,
    have_distinct_positions,
)
from homesift.operators.skew import saved

_KNOT_QUANTILES = [0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98]
_PAIRS_PER_EXAMPLE = 4
_PAIR_BATCH_SIZE = 4096
_MAX_NEWTON_STEPS = 30
# Bin width of the strength histogram. Features are bounded, so the number of bins is too.
_BIN_WIDTH = 1 / 256
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)


@dataclass(frozen=True)
class Ranker:
    """Linear model over a text's signals and hinge features of its summary statistics."""

    low: np.ndarray
    high: np.ndarray
    knots: np.ndarray
    weights: np.ndarray

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Return one feature row per signal row, clipping signals to the training range."""
        signals = signals.clip(self.low, self.high)
        hinge_features = [
            np.maximum(signals[:, :N_SUMMARY_STATS] - knot, 0) for knot in self.knots
        ]
        return np.hstack([signals, *hinge_features])

    def strengths(self, signals: np.ndarray) -> np.ndarray:
        """Return the strength of each signal row, independent of the other rows in the batch."""
        return (self.features(signals) * self.weights).sum(axis=1)

    def strength_of_text(self) -> Column:
        """Return a column with the strength of ``text``, treating null as empty."""

        @arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            return pa.array(self.strengths(_extract_signal_matrix(texts)))

        return strength(expr(TEXT_BYTES))


@dataclass(frozen=True)
class TrainingExamples:
    """Signals and binary quality labels of the training texts."""

    signals: np.ndarray
    is_good: np.ndarray

    def preferences(self) -> np.ndarray:
        """Return (good, bad) index pairs in which each example appears several times."""
        positives = np.flatnonzero(self.is_good)
        negatives = np.flatnonzero(~self.is_good)
        if not (len(positives) and len(negatives)):
            return np.zeros((0, 2), int)
        rng = np.random.default_rng(0)
        n_pairs = _PAIRS_PER_EXAMPLE * max(len(positives), len(negatives), 1000)
        pair_columns = [
            rng.permutation(np.resize(indices, n_pairs))
            for indices in (positives, negatives)
        ]
        return np.column_stack(pair_columns)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TrainingExamples:
    """Sample, by hash, at most ``max_examples`` documents whose ``labels.quality`` is 0 or 1.

    Other label values and labels with no matching document are ignored. A document with both labels
    is treated as bad. If an id has several texts, one is chosen deterministically.
    """
    valid_labels = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @arrow_udf("binary")
    def serialize_signals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _extract_signal_matrix(texts)], pa.binary()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", serialize_signals(expr(TEXT_BYTES)).alias("signals"))
        .groupBy("doc_id", "label")
        .agg(F.max("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    signals = np.frombuffer(b"".join(examples["signals"].to_pylist())).reshape(
        -1, N_SIGNALS
    )
    return TrainingExamples(signals, examples["label"].to_numpy() == 1)


def fit_ranker(
    signals: np.ndarray, preferences: np.ndarray, ridge: float = 1e-4
) -> Ranker:
    """Fit a ranker to ``preferences``, which are (better, worse) row indices into ``signals``.

    Newton's method minimises the mean logistic loss on the pairwise feature differences, plus an L2
    penalty of ``ridge`` times half the squared weights. With no preferences, all texts get the same
    strength.
    """
    if not len(preferences):
        signals = np.zeros((1, N_SIGNALS))
    knots = np.quantile(signals[:, :N_SUMMARY_STATS], _KNOT_QUANTILES, axis=0)
    ranker = Ranker(signals.min(axis=0), signals.max(axis=0), knots, np.zeros(0))
    features = ranker.features(signals)
    # The offset prevents scaling from amplifying near-constant features.
    scales = features.std(axis=0) + 0.02
    features /= scales

    weights = np.zeros(len(scales))
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for batch_slice in iter_slices(len(preferences), _PAIR_BATCH_SIZE):
            differences = (
                features[preferences[batch_slice, 0]]
                - features[preferences[batch_slice, 1]]
            )
            misrank_prob = (1 - np.tanh(differences @ weights / 2)) / 2
            gradient -= misrank_prob @ differences / len(preferences)
            differences *= np.sqrt(
                misrank_prob * (1 - misrank_prob) / len(preferences)
            )[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if gradient @ step < 1e-9:
            break
    return replace(ranker, weights=weights / scales)


def compute_strength_quantiles(strengths: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Return, for each level, the cutoff with the closest possible fraction of rows below it.

    Uses a histogram of ``strength`` over all rows, without sampling. Each cutoff lies midway
    between adjacent non-empty bins, so it never separates equal strengths.
    """
    histogram = strengths.groupBy(
        floor(col("strength") / _BIN_WIDTH).alias("bin")
    ).count()
    histogram = histogram.toArrow().sort_by("bin")
    if not len(histogram):
        return np.zeros(len(levels))
    lower_edges = histogram["bin"].to_numpy() * _BIN_WIDTH
    counts = histogram["count"].to_numpy()
    upper_edges = lower_edges + _BIN_WIDTH
    cutoffs = np.concatenate(
        [lower_edges[:1], (upper_edges[:-1] + lower_edges[1:]) / 2, upper_edges[-1:]]
    )
    cdf = np.concatenate([[0], counts.cumsum()]) / counts.sum()
    return cutoffs[((cdf[:-1] + cdf[1:]) / 2).searchsorted(levels)]


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranker and its training examples."""

    ranker: Ranker
    examples: TrainingExamples

    def threshold(
        self, strengths: DataFrame, reject_share: float | None = None
    ) -> float:
        """Return the ``reject_share`` quantile of the ``strength`` column.

        Defaults to the quantile that misclassifies the fewest training examples, breaking ties by
        the largest margin to the nearest example.
        """
        if reject_share is not None:
            return float(
                compute_strength_quantiles(strengths, np.array([reject_share]))[0]
            )
        cutoffs = np.unique(compute_strength_quantiles(strengths, _QUANTILE_LEVELS))
        train_strengths = self.ranker.strengths(self.examples.signals)
        positives = np.sort(train_strengths[self.examples.is_good])
        negatives = np.sort(train_strengths[~self.examples.is_good])
        if not (len(positives) and len(negatives)):
            return float(cutoffs[0])
        errors = (
            positives.searchsorted(cutoffs)
            + len(negatives)
            - negatives.searchsorted(cutoffs)
        )
        best_cutoffs = cutoffs[errors == errors.min()]
        return float(
            max(best_cutoffs, key=lambda cutoff: np.abs(train_strengths - cutoff).min())
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train a model that ranks documents with ``labels.quality`` 1 above those with 0.

    Uses at most ``max_examples`` labelled documents; see ``sample_labelled_examples``. If either
    class is missing there is nothing to learn, and by default every text then scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    return QualityModel(fit_ranker(examples.signals, examples.preferences()), examples)


def score_expr(strength: str, threshold: float) -> str:
    """Build SQL for the probability that a text is preferred to one at the threshold."""
    return f"1 / (1 + exp({threshold!r}D - {strength}))"


def with_quality_score(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Add a ``score`` from 0 to 1, which is at least 0.5 for texts at or above the threshold.

    The threshold is a quantile over ``docs``; see ``QualityModel.threshold``. ``text`` is the only
    column scored, and null is treated as empty. Identical texts get the same score and always fall
    on the same side of the threshold. Other columns pass through unless the output column has the
    same name. Long texts are not truncated, and empty input produces empty output.
    """
    return restore_passthrough_columns(
        _score_documents(docs, model, reject_share), docs, score="score"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows that ``with_quality_score`` scores at least 0.5, with their columns unchanged.

    Texts read from Parquet are scored only once, and the passing rows are selected at scan time.
    """
    aliased_docs = alias_passthrough_columns(docs, "text")
    if not have_distinct_positions(aliased_docs):
        return restore_passthrough_columns(
            _score_documents(docs, model, reject_share).filter("score >= 0.5"), docs
        )

    def select_passing_positions(df: DataFrame) -> DataFrame:
        strengths = saved(
            df.select(
                *POSITION_EXPRS, model.ranker.strength_of_text().alias("strength")
            )
        )
        score = score_expr("strength", model.threshold(strengths, reject_share))
        return strengths.filter(f"{score} >= 0.5")

    return restore_passthrough_columns(
        fetch_by_position(aliased_docs, select_passing_positions), docs
    )


def _score_documents(
    docs: DataFrame, model: QualityModel, reject_share: float | None
) -> DataFrame:
    # Computing the strengths twice is cheaper than materializing or shuffling the texts in between.
    docs_with_strength = alias_passthrough_columns(docs, "text").withColumn(
        "strength", model.ranker.strength_of_text()
    )
    threshold = model.threshold(docs_with_strength, reject_share)
    return docs_with_strength.withColumn(
        "score", expr(score_expr("strength", threshold))
    )


def _extract_signal_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([compute_text_signals(text.as_py()) for text in texts]).reshape(
        -1, N_SIGNALS
    )
