"""Migrate files from legacy installations into tables."""

from pyspark.sql import DataFrame

from homesift.functions.sql import with_columns
from homesift.operators import legacy
from homesift.operators.merging import with_listing_ids
from homesift.plans.merge import merge_ads
from homesift.sources.listing_store import create_store
from homesift.sources.store import Store
from homesift.sources.tables import write_table
from homesift.wording import GREEK_VOCABULARY, Vocabulary


def import_legacy_tables(
    files: DataFrame, output_dir: str, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataFrame:
    """Import the best available file from each installation into ``<output_dir>/listings``.

    ``files`` has either one row per file, with its ``csv_text``, or one row per ``record``.
    ``<output_dir>/file_report`` records every file's state so corrupt files can be investigated.
    """
    validate_fn = legacy.get_file_states
    import_fn = legacy.import_listings
    if "csv_text" not in files.columns:
        validate_fn = legacy.get_file_states_from_records
        import_fn = legacy.import_listings_from_records
    file_states = write_table(validate_fn(files), f"{output_dir}/file_report")
    listings = import_fn(
        files, legacy.choose_restore_sources(files, file_states), vocabulary
    )
    return write_table(listings, f"{output_dir}/listings")


def create_store_from_legacy_tables(
    files: DataFrame,
    store_path: str,
    ledger_path: str | None = None,
    vocabulary: Vocabulary = GREEK_VOCABULARY,
) -> Store:
    """Create a single store from the histories of all installations, deduplicating ads.

    Legacy rows have no ids, so they are numbered by region and row position. ``ledger_path`` points
    to a Parquet table of the URLs that the installations had already seen.
    """
    imported = import_legacy_tables(files, f"{store_path}/migration", vocabulary)
    ads = with_listing_ids(
        with_columns(imported, listing_id="bigint(NULL)"), ["pref", "row_no"]
    )
    store = create_store(files.sparkSession, store_path, ledger=ledger_path)
    merge_ads(store, ads, ["listing_id"])
    store.commit()
    return store


def import_logs(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write runs to ``<output_dir>/runs`` and malformed lines to ``<output_dir>/quarantine``."""
    parsed_lines = legacy.parse_log_lines(lines)
    write_table(
        parsed_lines.filter("logged_at IS NULL").select(*lines.columns),
        f"{output_dir}/quarantine",
    )
    return write_table(legacy.extract_logged_runs(parsed_lines), f"{output_dir}/runs")
