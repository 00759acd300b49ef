"""Monitoring reports for crawls, the ledger and extracted data quality."""

from pyspark.sql import DataFrame, SparkSession

from homesift.analytics import crawls, quality, seen_filter, sketches
from homesift.analytics.label_suggestions import suggest_fields
from homesift.operators import ledger
from homesift.operators.extraction import parse_ads
from homesift.operators.pages import IS_FETCHED, filter_ad_pages
from homesift.queries.extraction import collect_attributes
from homesift.session import new_work_path
from homesift.sources.tables import InputTables, write_table


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's progress, stop reason and failed fetch count."""
    tables = InputTables(spark, data_dir)
    return crawls.compute_crawl_health(tables.page_snapshots(), tables.crawl_plan())


def inventory_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, delisted and relisted ads between each region's complete crawls."""
    tables = InputTables(spark, data_dir)
    return crawls.compute_inventory_churn(
        tables.snapshots_to_parse(), tables.crawl_plan()
    )


def ad_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each ad was first and last listed, and whether it has been delisted."""
    tables = InputTables(spark, data_dir)
    return crawls.ad_lifetimes(tables.snapshots_to_parse(), tables.crawl_plan())


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's survival curve: the share of ads still listed after N days."""
    return crawls.compute_survival_curves(ad_lifetimes(spark, data_dir))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that are inconsistent between the ledger and the listings."""
    tables = InputTables(spark, data_dir)
    return ledger.disagreements(tables.url_ledger(), tables.listings())


def recover_rejected_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads that the ledger excludes after a failed attempt but that now have a valid page."""
    tables = InputTables(spark, data_dir)
    return ledger.find_recoverable_ads(
        tables.page_snapshots(), tables.url_ledger(), tables.listings(), tables.rules()
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily shares of fetched ad pages with paired cells, a price, heading, text and map."""
    tables = InputTables(spark, data_dir)
    pages = filter_ad_pages(tables.snapshots_to_parse()).filter(IS_FETCHED)
    return quality.compute_extraction_health(parse_ads(pages, tables.labels()))


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page labels that map to no field, which indicate schema drift on the site."""
    return quality.find_unknown_labels(collect_attributes(spark, data_dir))


def suggest_label_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a field mapping for each unknown label, in case it is a renamed known label."""
    return suggest_fields(collect_attributes(spark, data_dir))


def untranslated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that remain partly or wholly in Greek after translation."""
    tables = InputTables(spark, data_dir)
    return quality.find_untranslated_values(tables.raw_listings(), tables.vocabulary())


def conversion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly completeness and conversion failures for each typed field."""
    tables = InputTables(spark, data_dir)
    return quality.compute_conversion_quality(
        tables.raw_listings(), tables.vocabulary()
    )


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URLs fetched per day and week from stored daily sketches."""
    daily_sketches = sketches.build_daily_url_sketches(
        InputTables(spark, data_dir).page_snapshots()
    )
    return sketches.estimate_distinct_urls(
        write_table(daily_sketches, new_work_path(spark, "sketches"))
    )


def approx_most_fetched_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequently fetched URLs, which waste the fetch budget."""
    return sketches.find_most_fetched_urls(
        InputTables(spark, data_dir).page_snapshots()
    )


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ad URL against a stored approximate membership filter built from the ledger."""
    tables = InputTables(spark, data_dir)
    url_filter = seen_filter.build_seen_filter(ledger.clean_lines(tables.url_ledger()))
    stored_filter = write_table(url_filter, new_work_path(spark, "seen-filter"))
    return seen_filter.probe_seen_filter(
        filter_ad_pages(tables.page_snapshots()), stored_filter
    )
