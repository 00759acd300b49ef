"""MLlib models trained on the stored ads.

Supervised models use a time-based split to mirror production: train on older ads, score recent ones.
Attributes are encoded as tokens such as ``floor=2.0``, so null or unseen values contribute nothing.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from homesift.analytics.free_text import extract_property_type
from homesift.analytics.market import is_positive_finite, priced_ads
from homesift.functions.sql import collection_literal, with_columns
from homesift.functions.text import strip
from homesift.operators.medians import compute_grouped_medians
from homesift.operators.merging import first_per_ad
from homesift.operators.skew import lookup_join, saved

RECENT_DAYS = 90

# Feature hashing keeps the vector at this size, regardless of the number of distinct tokens.
_N_FEATURES = 1 << 16
# Prior weight, as a pseudo-count of ads, for shrinking a location's median toward the overall median.
_PRIOR_ADS = 1
# Mistyped prices are off by orders of magnitude; clipping limits their influence on least squares.
_MAX_LOG_RESIDUAL = 0.7
# Keeps the predicted price finite and positive for any area.
_MAX_LOG_DOUBLE = 700

_PRICE_ATTRIBUTES = {
    "size": "floor(ln(area) * 4)",
    "built": "year(construction_year) DIV 5",
    "renovated": "renovation_year IS NOT NULL",
    "energy": "energy_performance_index",
    **{
        name: name
        for name in ("type", "floor", "condition", "view", "heating", "stone")
    },
}
_TYPE_ATTRIBUTES = {
    "size": "floor(ln(area) * 12)",
    "named": f"coalesce({extract_property_type('name')}, {extract_property_type('description')})",
    **{
        name: name
        for name in ("transaction", "bedrooms", "floor", "type_of_type", "stone")
    },
}


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Return a ``predicted_price`` for each recent sale or rental ad, training only on older ads.

    Log unit price is modelled as the location's median plus a ridge regression on the property's
    attributes and the quarter. Recent ads are assigned the latest training quarter.
    """
    ads = priced_ads(listings).filter("transaction IN ('Sale', 'Rent')")
    ads = _with_age(
        ads.selectExpr(
            "listing_id",
            "transaction",
            "price",
            "area",
            "fetched_at",
            f"{strip('location')} AS place",
            "ln(price) - ln(area) AS level",
            f"{_feature_tokens(_PRICE_ATTRIBUTES)} AS tokens",
        )
    )
    ads = _with_base_level(ads)
    quarter_token = f"'quarter=' || greatest(age_days DIV {RECENT_DAYS}, 1)"
    ads = with_columns(
        ads,
        label=_clip("level - base"),
        tokens=f"transform(tokens || array({quarter_token}), token -> transaction || ':' || token)",
    )
    train_ads = ads.filter("NOT is_recent")
    recent_ads = ads.filter("is_recent")
    if n_train := train_ads.count():
        # Without standardisation the penalty acts like a few extra ads, so rare values can't overfit.
        ridge = LinearRegression(
            regParam=1 / n_train, standardization=False, maxIter=25, tol=1e-4
        )
        scored = _fit_and_predict(ridge, train_ads, recent_ads)
    else:
        scored = with_columns(recent_ads, prediction="0D")
    log_price = _clip(f"ln(area) + base + {_clip('prediction')}", _MAX_LOG_DOUBLE)
    predicted_price = f"if(base IS NULL, NULL, exp({log_price})) AS predicted_price"
    return scored.selectExpr("listing_id", "transaction", "price", predicted_price)


def predict_types(listings: DataFrame, known_types: Iterable[str]) -> DataFrame:
    """Return a naive Bayes ``predicted_type`` for each ad outside the training set.

    ``role`` is ``fill`` for ads without a known type and ``test`` for recent ads that have one.
    The latter form a holdout set for evaluating the predictions.
    """
    known_types_sql = collection_literal(sorted(set(known_types)), "array<string>")
    ads = _with_age(
        first_per_ad(listings).selectExpr(
            "listing_id",
            "type",
            "fetched_at",
            f"coalesce(array_contains({known_types_sql}, type), false) AS is_labelled",
            f"{_feature_tokens(_TYPE_ATTRIBUTES)} AS tokens",
        )
    )
    train_ads = ads.filter("is_labelled AND NOT is_recent")
    ads_to_score = ads.filter("is_recent OR NOT is_labelled")
    columns = ("listing_id", "if(is_labelled, 'test', 'fill') AS role", "type")
    classes = train_ads.selectExpr("sort_array(collect_set(type))").first()[0]
    if not classes:
        return ads_to_score.selectExpr(*columns, "string(NULL) AS predicted_type")

    classes_sql = collection_literal(classes, "array<string>")
    train_ads = with_columns(
        train_ads, label=f"double(array_position({classes_sql}, type) - 1)"
    )
    scored = _fit_and_predict(NaiveBayes(smoothing=0.02), train_ads, ads_to_score)
    return scored.selectExpr(
        *columns, f"{classes_sql}[int(prediction)] AS predicted_type"
    )


def cluster_market_segments(listings: DataFrame, n_segments: int = 6) -> DataFrame:
    """Cluster sale ads with k-means on standardised log area and log unit price."""
    ads = priced_ads(listings).filter("transaction = 'Sale'")
    # price / area can overflow for extreme values, so fall back to the difference of their logs.
    log_unit_price = (
        f"if({is_positive_finite('unit_price')}, ln(unit_price), ln(price) - ln(area))"
    )
    ads = saved(
        ads.selectExpr("listing_id", "ln(area) AS size", f"{log_unit_price} AS price")
    )
    size_stats, price_stats = ads.selectExpr(
        _mean_and_stddev("size"), _mean_and_stddev("price")
    ).first()
    standardised = ads.selectExpr(
        "listing_id",
        f"{_standardise('size', size_stats)} AS size_score",
        f"{_standardise('price', price_stats)} AS price_score",
    )
    if not (size_stats or price_stats):
        return with_columns(standardised, segment="0")
    points = with_columns(standardised, features="array(size_score, price_score)")
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=n_segments,
        predictionCol="segment",
        solver="row",
        seed=1,
        maxIter=100,
        tol=0.01,
    )
    return k_means.fit(points).transform(points).drop("features")


def _feature_tokens(attributes: Mapping[str, str]) -> str:
    tokens = ", ".join(
        f"'{name}=' || string({value})" for name, value in attributes.items()
    )
    return f"array_compact(array({tokens}))"


def _with_age(ads: DataFrame) -> DataFrame:
    """Materialize ``ads`` and add ``age_days`` and ``is_recent``, relative to the latest fetch."""
    ads = saved(ads)
    max_fetched_at = ads.selectExpr("max(fetched_at)").first()[0]
    reference_ts = f"TIMESTAMP_NTZ '{max_fetched_at or datetime.max}'"
    return with_columns(
        ads,
        age_days=f"timestampdiff(DAY, fetched_at, {reference_ts})",
        is_recent=f"fetched_at >= {reference_ts} - INTERVAL {RECENT_DAYS} DAYS",
    )


def _with_base_level(ads: DataFrame) -> DataFrame:
    """Add ``base``: the place's median log unit price in older ads, shrunk toward the overall median."""
    train_ads = ads.filter("NOT is_recent")
    market_keys = ["transaction", "place"]
    overall_medians = compute_grouped_medians(
        train_ads, ["transaction"], {"overall": "level"}
    )
    local_medians = compute_grouped_medians(
        train_ads, market_keys, {"local": "level"}, ["count(*) AS n_ads"]
    )
    smoothed = f"(n_ads * local + {_PRIOR_ADS} * overall) / (n_ads + {_PRIOR_ADS})"
    ads = lookup_join(
        lookup_join(ads, overall_medians, ["transaction"], "left"),
        local_medians,
        market_keys,
        "left",
    )
    return with_columns(ads, base=f"coalesce({smoothed}, overall)")


def _mean_and_stddev(value: str) -> str:
    """Return SQL for the mean and standard deviation as an array, or null if the values are constant."""
    return f"if(min({value}) < max({value}), array(avg({value}), stddev_pop({value})), NULL)"


def _standardise(value: str, stats: list[float] | None) -> str:
    """Return SQL for the z-score, made non-nullable for MLlib."""
    return f"coalesce(({value} - {stats[0]}D) / {stats[1]}D, 0)" if stats else "0D"


def _clip(value: str, limit: float = _MAX_LOG_RESIDUAL) -> str:
    return f"greatest(least({value}, {limit}D), -{limit}D)"


def _fit_and_predict(
    estimator: Estimator, train_ads: DataFrame, ads_to_score: DataFrame
) -> DataFrame:
    """Fit ``label`` on the ``tokens`` of ``train_ads``, and add ``prediction`` to ``ads_to_score``."""
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES
    )
    return Pipeline(stages=[encoder, estimator]).fit(train_ads).transform(ads_to_score)
