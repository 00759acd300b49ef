"""Convert raw ad records to typed, repaired and translated listings, without any shuffle.

``validate`` flags each record and preserves its raw text, so the accepted and rejected records
are complementary filters on the same DataFrame.
"""

from pyspark.sql import DataFrame

from homesift.functions import categories, dates, numbers
from homesift.functions.sql import (
    quote,
    quote_all,
    with_columns,
    with_columns_evaluated_once,
)
from homesift.schemas import CATEGORY_FIELDS
from homesift.wording import GREEK_VOCABULARY, NON_OFFER_TRANSACTIONS, Vocabulary

_VALIDATION_COLUMNS = (
    "stated_price",
    "stated_area",
    "unit_price",
    "factor",
    "repaired_price",
)


def with_amounts(records: DataFrame) -> DataFrame:
    """Add ``negotiable`` and the numeric ``stated_price``, ``stated_area`` and ``unit_price``.

    The unit price is derived only when the ad omits it; an unparseable value stays null.
    """
    records = with_columns_evaluated_once(
        records,
        stated_price=numbers.price("price"),
        stated_area=numbers.parse_area("area"),
        unit_price=numbers.parse_greek_number("price_per_sqm"),
    )
    return with_columns(
        records,
        negotiable=numbers.is_negotiable("price"),
        unit_price="if(price_per_sqm IS NULL, try_divide(stated_price, stated_area), unit_price)",
    )


def validate(records: DataFrame) -> DataFrame:
    """Add the parsed amounts, the first applicable ``reject_reason`` and the ``repaired_price``.

    An existing reject reason takes precedence. Advertisers abbreviate 250,000 as 250, so a scale
    ``factor`` is inferred from the ratio of unit price times area to the stated price.
    """
    reason_expr = f"""CASE
        WHEN price IS NULL OR area IS NULL THEN 'missing_required'
        WHEN stated_price IS NULL THEN 'bad_price'
        WHEN stated_area IS NULL THEN 'bad_area'
        WHEN unit_price IS NULL THEN 'bad_unit_price'
        WHEN transaction IS NULL THEN 'missing_transaction'
        WHEN transaction IN ({quote_all(NON_OFFER_TRANSACTIONS)}) THEN 'not_an_offer' END"""
    if "reject_reason" in records.columns:
        reason_expr = f"coalesce(reject_reason, {reason_expr})"
    ratio_expr = "try_divide(unit_price * stated_area, stated_price)"
    factor_expr = f"coalesce(int({numbers.scale_factor(ratio_expr, numbers.ABBREVIATION_BANDS)}), 1)"
    return with_columns(
        with_amounts(records),
        reject_reason=reason_expr,
        factor=factor_expr,
        repaired_price=f"stated_price * {factor_expr}",
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid offers, with their fields still as raw text."""
    return validated_df.filter("reject_reason IS NULL").drop("reject_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and ``reject_reason``."""
    return validated_df.filter("reject_reason IS NOT NULL").drop(
        "negotiable", *_VALIDATION_COLUMNS
    )


def clean_offers(
    validated_df: DataFrame, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataFrame:
    """Return the valid offers with every field converted. Unparseable values become null."""
    line_feed = quote("\n")
    return with_columns(
        filter_accepted(validated_df),
        price="repaired_price",
        area="stated_area",
        price_per_sqm="unit_price",
        energy_performance_index=categories.energy_class("energy_performance_index"),
        other=f"replace(other, {line_feed}, ', ')",
        **count_conversions(vocabulary),
        **date_conversions(vocabulary),
        **category_conversions(vocabulary),
    ).drop(*_VALIDATION_COLUMNS)


def count_conversions(vocabulary: Vocabulary) -> dict[str, str]:
    """Return the SQL expressions that parse the floor and room count fields."""
    return {
        "floor": numbers.parse_floor_level("floor", vocabulary.get("floor", {})),
        "bedrooms": numbers.parse_integer("bedrooms"),
        "bathrooms": numbers.parse_integer("bathrooms"),
    }


def date_conversions(
    vocabulary: Vocabulary, today: str = "date(fetched_at)"
) -> dict[str, str]:
    """Return the date parsing expressions. An ad's "today" is its fetch date, not the job's."""
    months = vocabulary.get("month", {})
    return {
        "upload_date": dates.parse_posting_date("upload_date", today, months),
        "available_date": dates.parse_availability_date("available_date", months),
        "construction_year": dates.parse_year_start("construction_year"),
        "renovation_year": dates.parse_year_start("renovation_year"),
    }


def category_conversions(vocabulary: Vocabulary) -> dict[str, str]:
    """Return the SQL expressions that translate each categorical field with its own vocabulary."""
    return {
        field: categories.translate_terms(field, vocabulary.get(field, {}))
        for field in CATEGORY_FIELDS
    }
