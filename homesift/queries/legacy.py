"""Migration from legacy single-machine installations, and backward-compatible exports."""

from pyspark.sql import DataFrame, SparkSession

from homesift.operators import legacy
from homesift.operators.ledger import get_seen_urls
from homesift.plans import migration
from homesift.queries import views
from homesift.queries.ingestion import ingest_scheduled_runs
from homesift.session import new_work_path
from homesift.sources import ledger_files
from homesift.sources.listing_store import LISTINGS
from homesift.sources.tables import InputTables, read_table


def check_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state of each installation's table and backup, and which to restore from."""
    files = InputTables(spark, data_dir).legacy_files()
    return legacy.choose_restore_sources(files, legacy.get_file_states(files))


def import_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the installations' historical CSV data as typed listings."""
    tables = InputTables(spark, data_dir)
    folder = new_work_path(spark, "legacy-tables")
    imported = migration.import_legacy_tables(
        tables.legacy_files(), folder, tables.vocabulary()
    )
    return imported.selectExpr(
        "pref",
        "row_no",
        "file_id",
        *views.CLEAN_AD_COLUMNS,
        views.EXTRA_ATTR_COUNT_COLUMN,
    )


def legacy_price_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported prices that the legacy cleaning left off by a power of ten."""
    tables = InputTables(spark, data_dir)
    restore_sources = check_legacy_files(spark, data_dir)
    imported = legacy.import_listings(
        tables.legacy_files(), restore_sources, tables.vocabulary()
    )
    return legacy.find_misscaled_prices(imported)


def import_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse runs from the legacy text logs, including whether each run saved its listings."""
    lines = InputTables(spark, data_dir).log_lines()
    return migration.import_logs(lines, new_work_path(spark, "legacy-logs"))


def migrate_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all installations' histories to a new store and return its deduplicated listings."""
    tables = InputTables(spark, data_dir)
    store = migration.create_store_from_legacy_tables(
        tables.legacy_files(),
        new_work_path(spark, "store"),
        tables.path("url_ledger"),
        tables.vocabulary(),
    )
    return store.read(LISTINGS).selectExpr(
        "listing_id", "run_id", *views.CLEAN_AD_COLUMNS, views.EXTRA_ATTR_COUNT_COLUMN
    )


def export_ledger_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the attempted URLs as text, one per line, and read them back."""
    folder = new_work_path(spark, "ledger-text")
    seen_urls = get_seen_urls(InputTables(spark, data_dir).url_ledger())
    ledger_files.write_ledger_text(
        seen_urls, f"{folder}/lines", unwritable=f"{folder}/unwritable"
    )
    lines = ledger_files.read_ledger(spark, f"{folder}/lines", "text").select("url")
    return lines.union(read_table(spark, {"url": "string"}, f"{folder}/unwritable"))


def export_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the daily runs as legacy log lines."""
    return legacy.format_log_lines(ingest_scheduled_runs(spark, data_dir))
