"""Housing market reports and models."""

from pyspark.sql import DataFrame, SparkSession

from homesift.analytics import geography, market, models, places
from homesift.analytics.free_text import (
    TEXT_FIELDS,
    fill_from_text,
    find_text_conflicts,
)
from homesift.analytics.price_index import price_index
from homesift.analytics.sketches import estimate_unit_price_quantiles
from homesift.session import new_work_path
from homesift.sources.tables import InputTables, write_table


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median asking prices by transaction, location and type, with subtotals."""
    return market.summarise_markets(InputTables(spark, data_dir).listings())


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's monthly unit price, with smoothing and year-over-year change."""
    return market.compute_monthly_trend(InputTables(spark, data_dir).listings())


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index adjusted for changes in the mix of advertised locations."""
    return price_index(InputTables(spark, data_dir).listings())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's lower, median and upper unit price quantiles in bounded memory."""
    return estimate_unit_price_quantiles(InputTables(spark, data_dir).listings())


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross annual rental yield by location and property type."""
    return market.compute_rental_yields(InputTables(spark, data_dir).listings())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose unit price is an outlier for their location."""
    return market.find_price_outliers(InputTables(spark, data_dir).listings())


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest offers by unit price per transaction, location and property type."""
    return market.find_cheapest_offers(InputTables(spark, data_dir).listings())


def feature_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's frequency and its price premium relative to the location."""
    return market.compute_feature_premiums(InputTables(spark, data_dir).listings())


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest comparable offers within a kilometre of each ad."""
    return geography.find_nearest_comparables(InputTables(spark, data_dir).listings())


def same_home_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate ad pairs that list the same home under different codes."""
    return geography.find_duplicate_ad_pairs(InputTables(spark, data_dir).listings())


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a spatial grid of median unit prices, smoothed over neighbouring cells."""
    return geography.compute_price_grid(InputTables(spark, data_dir).listings())


def supply_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of listings."""
    return geography.find_supply_hotspots(InputTables(spark, data_dir).listings())


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ad to a place by any spelling variant, falling back to the nearest place."""
    listings = InputTables(spark, data_dir).listings()
    place_lookup = write_table(
        places.build_place_lookup(listings), new_work_path(spark, "places")
    )
    return places.resolved_locations(listings, place_lookup)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair asking price for each recent ad with a model trained on older ads."""
    return models.estimate_prices(InputTables(spark, data_dir).listings())


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the homes for sale into six segments by size and price level."""
    return models.cluster_market_segments(InputTables(spark, data_dir).listings())


def fill_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the property type where it is missing, and for recent ads to validate the model."""
    tables = InputTables(spark, data_dir)
    return models.predict_types(
        tables.listings(), tables.vocabulary().get("type", {}).values()
    )


def fields_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's type, floor, rooms and years, filling missing values from free text."""
    filled = fill_from_text(InputTables(spark, data_dir).listings())
    return filled.select("listing_id", *TEXT_FIELDS, "filled_fields")


def fill_described_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values from free text for ads whose form fields are mostly blank."""
    filled = fill_from_text(InputTables(spark, data_dir).described_listings())
    return filled.select("listing_id", *TEXT_FIELDS, "filled_fields")


def form_text_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between form fields and free text in described listings, usually typos."""
    return find_text_conflicts(InputTables(spark, data_dir).described_listings())
