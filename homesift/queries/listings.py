"""Listings table maintenance: merging, history, backup and export."""

from pyspark.sql import DataFrame, SparkSession

from homesift.operators import history
from homesift.operators.cleaning import clean_offers, validate
from homesift.operators.merging import first_per_ad_with_counts, with_ad_key
from homesift.plans.drills import run_compaction_drill
from homesift.plans.maintenance import back_up_listings
from homesift.plans.merge import merge_ads, upsert_latest
from homesift.queries import views
from homesift.session import new_work_path
from homesift.sources import listings_csv
from homesift.sources.backup import open_backup
from homesift.sources.listing_store import (
    INHERITED_LEDGER,
    LATEST_LISTINGS,
    LISTINGS,
    create_store,
)
from homesift.sources.store import Store
from homesift.sources.tables import InputTables, write_table


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings, returning each ad's first row and its row count."""
    columns = (
        "listing_id",
        "code",
        "url",
        "fetched_at",
        "transaction",
        "price",
        "area",
    )
    return first_per_ad_with_counts(
        InputTables(spark, data_dir).listings().select(*columns)
    )


def merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned records into the listings, keeping the first row for each ad."""
    tables = InputTables(spark, data_dir)
    store = create_store(spark, new_work_path(spark, "store"), tables.path("listings"))
    merge_ads(store, _load_cleaned_records(tables), ["record_id"])
    store.commit()
    return with_ad_key(store.read(LISTINGS)).selectExpr(*views.MERGED_LISTING_COLUMNS)


def upsert_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned records and return each ad's latest state with the action applied."""
    tables = InputTables(spark, data_dir)
    store = Store(spark, new_work_path(spark, "store"))
    for ads in (tables.listings(), _load_cleaned_records(tables)):
        upsert_latest(store, ads)
        store.commit()
    action_expr = """CASE WHEN NOT was_stored THEN 'inserted'
                     WHEN record_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action"""
    state_columns = (
        "url",
        "fetched_at",
        "transaction",
        "location",
        "price",
        "area",
        "negotiable",
    )
    return store.read(LATEST_LISTINGS).selectExpr(
        "ad_key", action_expr, "first_seen", *state_columns
    )


def backup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the listings, overwriting a backup from before the last run, and read it back."""
    tables = InputTables(spark, data_dir)
    folder = new_work_path(spark, "backup")
    last_run_id = tables.listings().selectExpr("coalesce(max(run_id), 0)").first()[0]
    previous_store = Store(spark, f"{folder}/earlier")
    previous_store.add(LISTINGS, tables.listings().filter(f"run_id < {last_run_id}"))
    for store in (
        previous_store,
        create_store(spark, f"{folder}/store", tables.path("listings")),
    ):
        back_up_listings(store, f"{folder}/copy")
    return (
        open_backup(spark, f"{folder}/copy")
        .read(LISTINGS)
        .selectExpr(*views.STORED_LISTING_COLUMNS)
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store partitioned by run and return the reader-visible counts."""
    tables = InputTables(spark, data_dir)
    folder = new_work_path(spark, "compaction")
    for name, df in (("listings", tables.listings()), ("ledger", tables.url_ledger())):
        rebalanced = df.selectExpr("*", "run_id AS run").hint("rebalance", "run")
        rebalanced.write.partitionBy("run").parquet(f"{folder}/{name}")
    store = create_store(
        spark, f"{folder}/store", f"{folder}/listings", f"{folder}/ledger"
    )
    return run_compaction_drill(
        store, {"listings": LISTINGS, "ledger": INHERITED_LEDGER}
    )


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings to CSV and read them back."""
    folder = new_work_path(spark, "csv")
    listings_csv.write_listings_csv(InputTables(spark, data_dir).listings(), folder)
    return listings_csv.read_listings_csv(spark, folder).selectExpr(
        *views.STORED_LISTING_COLUMNS
    )


def read_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings to CSV and read them back with one file split per task."""
    folder = new_work_path(spark, "csv")
    listings_csv.write_listings_csv(InputTables(spark, data_dir).listings(), folder)
    listings = listings_csv.read_listings_csv(spark, folder, in_splits=True)
    return listings.selectExpr(*views.STORED_LISTING_COLUMNS)


def export_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV with one column per unknown label and read its cells back."""
    folder = new_work_path(spark, "label-columns")
    listings_csv.write_label_columns_csv(
        InputTables(spark, data_dir).listings(), folder
    )
    return listings_csv.read_label_columns_csv(spark, folder)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ad's asking price history as validity periods."""
    tables = InputTables(spark, data_dir)
    periods = history.build_price_periods(tables.listings(), tables.raw_listings())
    return write_table(periods, new_work_path(spark, "price-history"))


def offers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers found by each crawl, with prices as of the end of that crawl."""
    tables = InputTables(spark, data_dir)
    offers = history.get_offers_as_of(
        tables.snapshots_to_parse(), tables.listings(), tables.rules()
    )
    return write_table(offers, new_work_path(spark, "offers-as-of"))


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive unchanged snapshots of each URL into one row per version."""
    versions = history.build_page_versions(
        InputTables(spark, data_dir).page_snapshots()
    )
    stored_versions = write_table(versions, new_work_path(spark, "page-versions"))
    return stored_versions.selectExpr("* EXCEPT (html)", "length(html) AS html_chars")


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw record to a group of reposts of the same ad."""
    return history.group_reposts(InputTables(spark, data_dir).raw_listings())


def _load_cleaned_records(tables: InputTables) -> DataFrame:
    return clean_offers(validate(tables.raw_listings()), tables.vocabulary())
