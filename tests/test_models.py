"""Tests for model accuracy on held-out ads."""

from collections import Counter
from datetime import date, datetime, timedelta
from unicodedata import normalize

import numpy as np
import pytest

from homesift import schemas
from homesift.analytics import models
from homesift.analytics.free_text import TEXT_FIELDS, fill_from_text
from homesift.analytics.label_suggestions import suggest_fields
from homesift.functions.sql import with_columns
from homesift.operators.extraction import extract_ad_attributes
from homesift.queries import market, monitoring
from homesift.queries.statements import load_statement
from homesift.sources.tables import InputTables
from homesift.wording import GREEK_LABELS, GREEK_VOCABULARY
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_duckdb_sql,
    read_parquet_rows,
)

PROPERTY_TYPES = list(GREEK_VOCABULARY["type"].values())


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


def split_ads_by_cutoff(ads):
    cutoff = max(ad["fetched_at"] for ad in ads) - timedelta(90)
    train_ads = [ad for ad in ads if ad["fetched_at"] < cutoff]
    return train_ads, {ad["listing_id"]: ad for ad in ads if ad["fetched_at"] >= cutoff}


def read_listings_with_overrides(spark, folder, listing_ids, **overrides):
    predicate = f"listing_id IN ({', '.join(map(str, listing_ids))})"
    column_exprs = {
        name: f"if({predicate}, {value}, {name})" for name, value in overrides.items()
    }
    return with_columns(InputTables(spark, folder).listings(), **column_exprs)


def make_listings_df(spark, *ads):
    defaults = {
        "transaction": "Sale",
        "price": 1000,
        "area": 10,
        "fetched_at": datetime(2025, 1, 1),
    }
    rows = ({**defaults, "listing_id": n, **ad} for n, ad in enumerate(ads))
    return create_df(spark, schemas.LISTINGS, rows)


def test_price_model_beats_median_baseline_without_target_leakage(spark, folder):
    ads = run_duckdb_sql(load_statement("priced_ads"), folder)
    train_ads, holdout_ads = split_ads_by_cutoff(
        [ad for ad in ads if ad["transaction"] in ("Sale", "Rent")]
    )
    median_unit_prices = {
        transaction: np.median(
            [ad["unit_price"] for ad in train_ads if ad["transaction"] == transaction]
        )
        for transaction in ("Sale", "Rent")
    }
    estimates = collect_rows(market.price_model(spark, folder))
    assert sorted(row["listing_id"] for row in estimates) == sorted(holdout_ads)

    errors = np.log([row["predicted_price"] / row["price"] for row in estimates])
    baseline_errors = np.log(
        [
            median_unit_prices[ad["transaction"]] / ad["unit_price"]
            for ad in holdout_ads.values()
        ]
    )
    assert np.median(abs(errors)) < 0.6 * np.median(abs(baseline_errors))

    repriced_df = read_listings_with_overrides(
        spark, folder, holdout_ads, price="1D", price_per_sqm="1D"
    )
    expected = [{**row, "price": 1.0} for row in estimates]
    assert_same_rows(collect_rows(models.estimate_prices(repriced_df)), expected)


def test_estimates_price_when_transaction_type_has_training_data(spark):
    train_ad = {
        "fetched_at": datetime(2025, 1, 1) - timedelta(90, microseconds=1),
        "location": "a",
    }
    ad_at_cutoff = {
        "fetched_at": datetime(2025, 1, 1) - timedelta(90),
        "transaction": "Rent",
    }
    listings = make_listings_df(
        spark, train_ad, ad_at_cutoff, {"location": "unseen", "area": 20}
    )
    estimates = models.estimate_prices(listings).select("listing_id", "predicted_price")
    assert dict(map(tuple, estimates.collect())) == {1: None, 2: pytest.approx(2000)}


def test_type_model_beats_majority_class_baseline_without_target_leakage(spark, folder):
    ads = run_duckdb_sql(load_statement("distinct_ads"), folder)
    train_ads = [
        ad for ad in split_ads_by_cutoff(ads)[0] if ad["type"] in PROPERTY_TYPES
    ]
    [(majority_class, _)] = Counter(ad["type"] for ad in train_ads).most_common(1)
    predictions = collect_rows(market.fill_missing_type(spark, folder))
    assert len(predictions) == len(ads) - len(train_ads)
    assert {row["predicted_type"] for row in predictions} <= set(PROPERTY_TYPES)

    test_rows = [row for row in predictions if row["role"] == "test"]
    accuracy = np.mean([row["predicted_type"] == row["type"] for row in test_rows])
    assert (
        accuracy > np.mean([row["type"] == majority_class for row in test_rows]) + 0.4
    )

    masked_df = read_listings_with_overrides(
        spark, folder, [row["listing_id"] for row in predictions], type="NULL"
    )
    expected = [{**row, "role": "fill", "type": None} for row in predictions]
    assert_same_rows(
        collect_rows(models.predict_types(masked_df, PROPERTY_TYPES)), expected
    )


def test_predicts_type_when_training_data_exists(spark):
    train_ad = {"fetched_at": datetime(2020, 1, 1), "type": "Studio"}
    for ads, expected in (
        ([train_ad, {"area": 0}], "Studio"),
        ([{"type": "Studio"}], None),
    ):
        [row] = collect_rows(
            models.predict_types(make_listings_df(spark, *ads), PROPERTY_TYPES)
        )
        assert row["predicted_type"] == expected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segment_clusters_are_compact_and_converged(spark, data_root, scale):
    ads = run_duckdb_sql(load_statement("priced_ads"), f"{data_root}/{scale}")
    sales = {ad["listing_id"]: ad for ad in ads if ad["transaction"] == "Sale"}
    rows = collect_rows(market.market_segments(spark, f"{data_root}/{scale}"))
    assert sorted(row["listing_id"] for row in rows) == sorted(sales)

    log_features = np.log(
        [[sales[row["listing_id"]][x] for x in ("area", "unit_price")] for row in rows]
    )
    points = np.array([[row["size_score"], row["price_score"]] for row in rows])
    assert points == pytest.approx(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    )

    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("other_price", [3000, 1.7e308])
def test_constant_feature_scores_zero_and_identical_ads_share_segment(
    spark, other_price
):
    ads = [{"area": 0.5, "price": price} for price in (1000, 1000, other_price)]
    rows = collect_rows(models.cluster_market_segments(make_listings_df(spark, *ads)))
    assert [row["size_score"] for row in rows] == [0, 0, 0]
    assert sorted(Counter(row["segment"] for row in rows).values()) == [1, 2]


def test_suggests_fields_for_renamed_labels_but_not_new_labels(spark, folder):
    suggestions = monitoring.suggest_label_fields(spark, folder).select(
        "label", "suggested_field"
    )
    actual = dict(map(tuple, suggestions.collect()))
    renamed = {
        "Επίπεδο:": "floor",
        "Θέρμανση:": "heating",
        "Χρονολογία:": "construction_year",
    }
    expected = {
        **renamed,
        "Υπνοδωμάτια": "bedrooms",
        "Κήπος:": None,
        "Κοινόχρηστα:": None,
    }
    assert {label: actual[label] for label in expected} == expected


def test_held_out_label_matches_original_field(spark, folder):
    renewed_label, published_label = GREEK_LABELS["upload_date"]
    labels = {**GREEK_LABELS, "upload_date": [renewed_label]}
    suggestions = suggest_fields(
        extract_ad_attributes(InputTables(spark, folder).page_snapshots(), labels)
    )
    [row] = [
        row for row in collect_rows(suggestions) if row["label"] == published_label
    ]
    assert row["closest_field"] == "upload_date"


def test_fill_from_text_fills_nulls_and_preserves_existing_values(spark):
    description = (
        "Χτίστηκε το 1989, ανακαίνιση 2015. Στον 3ο όροφο, με 2 υ/δ και 1 μπάνιο."
    )
    matching_ad = {
        "name": "ΔΥΑΡΙ 50 τ.μ.",
        "description": "x " * 50_000 + description,
        "bedrooms": 5,
    }
    non_matching_ad = {
        "description": "Το σχολείο απέχει 1989 μέτρα. Χτίστηκε το 19890. Έχει 1,5 μπάνιο."
    }
    filled, unchanged = collect_rows(
        fill_from_text(make_listings_df(spark, matching_ad, non_matching_ad))
    )
    assert {field: filled[field] for field in filled["filled_fields"].split(",")} == {
        "type": "Two Room",
        "floor": 3,
        "bathrooms": 1,
        "construction_year": date(1989, 1, 1),
        "renovation_year": date(2015, 1, 1),
    }
    assert (filled["bedrooms"], unchanged["filled_fields"]) == (5, "")


@pytest.mark.parametrize("field", ["type", "bedrooms", "construction_year"])
def test_fill_from_text_recovers_masked_values(spark, folder, field):
    listings = InputTables(spark, folder).listings().filter(f"{field} IS NOT NULL")
    masked_df = with_columns(
        listings, stated=field, **{field: f"nullif({field}, {field})"}
    )
    metric_exprs = (f"count({field}) / count(*)", f"avg(int({field} = stated))")
    fill_rate, precision = fill_from_text(masked_df).selectExpr(*metric_exprs).first()
    assert fill_rate > 0.25
    assert precision > 0.95


def test_fill_from_text_returns_correct_value_or_null(spark):
    cases = {
        "μονοκατοικία με ανεξάρτητη γκαρσονιέρα": {},
        "Διαμέρισμα σε εξοχική περιοχή": {},
        "Διαμέρισμα σε εξοχικό περιβάλλον": {},
        "Οδός Πατριαρικού 5": {},
        "2-3 υπνοδωμάτια, ένα ή δύο μπάνια, 1ος ή 2ος όροφος. Χτίστηκε το 1980-85.": {},
        "Με 2 υπνοδωμάτια. Έχει 3 υπνοδωμάτια.": {},
        "Το σχολείο χτίστηκε το 1950. Ο ιδιοκτήτης μένει στον 2ο όροφο.": {},
        "Έχει αποθήκη στο υπόγειο. Σχεδιάζεται ανακαίνιση το 2030. Υπνοδωμάτιο: 14 τ.μ.": {},
        "Δεν είναι γκαρσονιέρα. ΟΧΙ στο ισόγειο, ούτε με 2 μπάνια.": {},
        "Τριάρι και όχι δυάρι, στον 2ο όροφο": {"type": "Three Room", "floor": 2},
        "ΕΞΟΧΙΚΗ\xa0ΚΑΤΟΙΚΙΑ ΜΕ ΔΥΟ ΛΟΥΤΡΑ": {"type": "Cottage", "bathrooms": 2},
        normalize("NFD", "Το δυάρι είναι στον τρίτο όροφο"): {
            "type": "Two Room",
            "floor": 3,
        },
        "Όροφος: Ημιυπόγειο. Υ/Δ: 1 Μπάνια: 2": {
            "floor": -0.5,
            "bedrooms": 1,
            "bathrooms": 2,
        },
        "Η οικοδομή χτίστηκε το 1975": {"construction_year": date(1975, 1, 1)},
    }
    filled = collect_rows(
        fill_from_text(
            make_listings_df(spark, *({"description": text} for text in cases))
        )
    )
    actual = [
        {field: ad[field] for field in TEXT_FIELDS if ad[field] is not None}
        for ad in filled
    ]
    assert dict(zip(cases, actual)) == cases


def test_fill_from_text_recovers_masked_form_fields_from_long_descriptions(
    spark, folder
):
    ads_by_id = {
        ad["listing_id"]: ad for ad in read_parquet_rows(folder, "described_listings")
    }
    null_exprs = {field: f"nullif({field}, {field})" for field in TEXT_FIELDS}
    masked_df = with_columns(
        InputTables(spark, folder).described_listings(), **null_exprs
    )
    filled = collect_rows(fill_from_text(masked_df))
    conflicts = Counter(
        row["field"] for row in collect_rows(market.form_text_conflicts(spark, folder))
    )
    for field in TEXT_FIELDS:
        pairs = [(ad[field], ads_by_id[ad["listing_id"]][field]) for ad in filled]
        labeled_pairs = [
            (extracted, expected)
            for extracted, expected in pairs
            if expected is not None
        ]
        matches = [
            extracted == expected
            for extracted, expected in labeled_pairs
            if extracted is not None
        ]
        assert len(matches) > 0.45 * len(labeled_pairs)
        assert np.mean(matches) > 0.97
        assert conflicts[field] == matches.count(False)


def test_models_learn_from_high_cardinality_features(spark):
    n_values = 3000
    train_timestamp = datetime(2020, 1, 1)
    ads = [
        {
            "stone": f"kind {n}",
            "type": PROPERTY_TYPES[n % 2],
            "price": 1000 + 500 * (n % 2),
            **overrides,
        }
        for overrides in [{"fetched_at": train_timestamp}] * 8 + [{}]
        for n in range(n_values)
    ]
    listings = make_listings_df(spark, *ads)
    type_predictions = collect_rows(models.predict_types(listings, PROPERTY_TYPES))
    assert (
        np.mean([row["predicted_type"] == row["type"] for row in type_predictions])
        > 0.97
    )
    price_predictions = collect_rows(models.estimate_prices(listings))
    errors = abs(
        np.log([row["predicted_price"] / row["price"] for row in price_predictions])
    )
    assert len(price_predictions) == n_values
    assert np.quantile(errors, 0.95) < 0.6 * np.log(1.5) / 2
