"""Queries for the raw record cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.categories import energy_class
from homesift.operators import cleaning
from homesift.plans.records import CLEAN_RECORDS, clean_or_quarantine_records
from homesift.queries import views
from homesift.session import new_work_path
from homesift.sources.store import Store
from homesift.sources.tables import InputTables


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid offers as typed, repaired and translated listings, and quarantine the rest."""
    tables = InputTables(spark, data_dir)
    store = Store(spark, new_work_path(spark, "cleaned"))
    clean_or_quarantine_records(store, tables.raw_listings(), tables.vocabulary())
    store.commit()
    return store.read(CLEAN_RECORDS).selectExpr(
        "record_id", "url", "fetched_at", *views.CLEAN_AD_COLUMNS
    )


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's price, area and unit price as numbers, and flag negotiable prices."""
    return cleaning.with_amounts(
        InputTables(spark, data_dir).raw_listings()
    ).selectExpr(
        "record_id",
        "negotiable",
        "stated_price AS price",
        "stated_area AS area",
        "unit_price AS price_per_sqm",
    )


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each record is a valid offer, with the reject reason if it is not."""
    validated = cleaning.validate(InputTables(spark, data_dir).raw_listings())
    return validated.selectExpr(
        "record_id", "reject_reason IS NULL AS accepted", "reject_reason"
    )


def repair_price_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price before and after rescaling abbreviations like 250 for 250,000."""
    offers = cleaning.filter_accepted(
        cleaning.validate(InputTables(spark, data_dir).raw_listings())
    )
    return offers.selectExpr(
        "record_id",
        "stated_price",
        "stated_area AS area",
        "unit_price AS price_per_sqm",
        "factor",
        "repaired_price AS price",
    )


def normalize_floor_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's floor and room counts as numbers."""
    tables = InputTables(spark, data_dir)
    return _apply_conversions(tables, cleaning.count_conversions(tables.vocabulary()))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's posting date, availability date and building years as dates."""
    tables = InputTables(spark, data_dir)
    return _apply_conversions(tables, cleaning.date_conversions(tables.vocabulary()))


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each record's categorical values to English."""
    tables = InputTables(spark, data_dir)
    return _apply_conversions(
        tables, cleaning.category_conversions(tables.vocabulary())
    )


def normalize_energy_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's energy class, both raw and normalized to Latin letters."""
    field = "energy_performance_index"
    conversions = {"stated_class": field, field: energy_class(field)}
    return _apply_conversions(InputTables(spark, data_dir), conversions)


def _apply_conversions(tables: InputTables, conversions: dict[str, str]) -> DataFrame:
    columns = [f"{expression} AS {name}" for name, expression in conversions.items()]
    return tables.raw_listings().selectExpr("record_id", *columns)
