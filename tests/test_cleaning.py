"""Tests for converting, validating and repairing raw records."""

from datetime import date, datetime

import pytest

from homesift import schemas
from homesift.functions.categories import translate_terms
from homesift.functions.sql import quote
from homesift.operators.cleaning import clean_offers, filter_rejected, validate
from homesift.sources.tables import InputTables
from homesift.wording import GREEK_LABELS, GREEK_VOCABULARY
from tests.helpers import evaluate_expr, create_df, collect_rows

BASE_RAW_LISTING = {
    "fetched_at": datetime(2025, 1, 2, 23, 59),
    "transaction": "Πώληση",
    "price": "400",
    "area": "50",
}

CONVERSIONS = {
    "price": {
        "120.000": 120000,
        "1.234,50": 1234.5,
        "450 € Συζητήσιμη": 450,
        "\xa0-1": -1,
        "0": 0,
    },
    "area": {"85,5": 85.5, "80-100": 90, "80 - 100": 90, "80-100-120": 90},
    "price_per_sqm": {"1.411,76": 1411.76, None: 8},
    "floor": {"Ημιυπόγειο": -0.5, "3ος": 3, "5ος+": None, "ισόγειο": None},
    "bedrooms": {"02": 2, " 3\xa0": 3, "5+": None, "2.5": None, "2147483648": None},
    "upload_date": {
        "Δευτέρα, 4 Ιαν 2021": date(2021, 1, 4),
        "4 JAN 2021": date(2021, 1, 4),
        "σήμερα, 10:15": date(2025, 1, 2),
        "30 Φεβ 2021": None,
    },
    "available_date": {
        "5/Jan/2021": date(2021, 1, 5),
        "Μαρ/2021": date(2021, 3, 1),
        "2021": date(2021, 1, 1),
        "31/Feb/2021": None,
        "Μαρ/21": None,
    },
    "construction_year": {
        "περίπου 1995": date(1995, 1, 1),
        "1990-1995": None,
        "0000": None,
    },
    "other": {"a\n\nb\r\n": "a, , b\r, "},
    "view": {
        "Θέα θάλασσα, Θέα βουνό": "Sea, Mountain",
        "Πώληση": "Πώληση",
        "": "",
        None: None,
    },
    "stone": {"Λυόμενο": "Prefab"},
    "energy_performance_index": {
        "Γ+": "C+",
        "\N{GREEK CAPITAL LETTER ETA}": "G",
        "\N{LATIN CAPITAL LETTER H}": "G",
        "Θ": "H",
        "Εξαιρείται": "Excluded",
        "Γ ": "Γ ",
    },
}


def validate_with_overrides(spark, *overrides):
    records = (
        {**BASE_RAW_LISTING, "record_id": n, **override}
        for n, override in enumerate(overrides)
    )
    return validate(create_df(spark, schemas.RAW_LISTINGS, records))


@pytest.mark.parametrize("field", CONVERSIONS)
def test_field_is_converted(spark, field):
    cases = CONVERSIONS[field]
    cleaned_df = clean_offers(
        validate_with_overrides(spark, *({field: text} for text in cases))
    ).select(field)
    assert [row[field] for row in collect_rows(cleaned_df)] == list(cases.values())


def test_first_failed_check_sets_reject_reason(spark):
    cases = [
        ({"area": None, "price": "x"}, "missing_required"),
        ({"price": "", "area": "x"}, "bad_price"),
        ({"price": "1e3"}, "bad_price"),
        ({"area": "-5", "price_per_sqm": "x"}, "bad_area"),
        ({"price_per_sqm": "", "transaction": None}, "bad_unit_price"),
        ({"area": "0"}, "bad_unit_price"),
        ({"transaction": None}, "missing_transaction"),
        ({"transaction": "Ζήτηση για Ενοικίαση"}, "not_an_offer"),
        ({"area": "0", "price_per_sqm": "5"}, None),
        ({"transaction": ""}, None),
    ]
    validated_rows = collect_rows(
        validate_with_overrides(spark, *(override for override, _ in cases))
    )
    assert [row["reject_reason"] for row in validated_rows] == [
        reason for _, reason in cases
    ]


def test_price_is_rescaled_only_when_too_low_by_power_of_ten(spark):
    cases = {
        ("250", "100", "2.500"): 250_000,
        ("25.000", "100", "2.500"): 250_000,
        ("250.000", "100", "2.500"): 250_000,
        ("100.000", "60", "1.667"): 100_000,
        ("100", "10", "95"): 1_000,
        ("100", "10", "105,1"): 100,
        ("0", "10", "95"): 0,
    }
    records = (
        dict(zip(("price", "area", "price_per_sqm"), raw_values))
        for raw_values in cases
    )
    ads = collect_rows(clean_offers(validate_with_overrides(spark, *records)))
    assert [ad["price"] for ad in ads] == list(cases.values())


def test_rejected_record_preserves_raw_values(spark):
    [row] = collect_rows(
        filter_rejected(
            validate_with_overrides(spark, {}, {"price": "ρωτήστε", "floor": "3ος"})
        )
    )
    assert list(row) == list(schemas.REJECTED_RECORDS)
    assert (row["price"], row["floor"], row["reject_reason"]) == (
        "ρωτήστε",
        "3ος",
        "bad_price",
    )


def test_terms_are_replaced_literally_and_in_order(spark):
    terms = {"a.": "b'", "b'": "\\$1${x}"}
    assert evaluate_expr(spark, translate_terms("text", terms), ["a. ab"]) == [
        "\\$1${x} ab"
    ]


def test_sql_literal_preserves_special_characters(spark):
    text = "'\\' \\n \n ${spark.app.name} \\u0041 % \\_ \x00 🏠"
    assert evaluate_expr(spark, quote(text), [""]) == [text]


def test_builtin_labels_and_vocabulary_match_input_tables(spark, data_root):
    tables = InputTables(spark, f"{data_root}/sf0.001")
    assert tables.labels() == GREEK_LABELS
    vocabulary = tables.vocabulary()
    assert vocabulary == GREEK_VOCABULARY
    assert all(
        list(vocabulary[field]) == list(terms)
        for field, terms in GREEK_VOCABULARY.items()
    )
