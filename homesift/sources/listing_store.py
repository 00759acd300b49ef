"""Table definitions and helpers for the ingestion store."""

from pyspark.sql import DataFrame, SparkSession

from homesift import schemas
from homesift.operators.ledger import clean_lines
from homesift.operators.merging import with_ad_key, with_listing_ids
from homesift.operators.skew import KEY_HASH, MaterializedFrame
from homesift.sources.store import Store, Table

# Inherited rows sort by ``listing_id``, feed rows by ``record_id``, crawled rows by link position.
_SOURCE_POSITION_FIELDS = {
    "record_id": "bigint",
    "crawl_id": "bigint",
    "page_no": "int",
    "link_pos": "int",
}

LISTINGS = Table(
    "listings",
    {**schemas.LISTINGS, **_SOURCE_POSITION_FIELDS},
    required=schemas.REQUIRED_COLUMNS["listings"],
)
# Index of listing keys, so that a merge does not have to scan the listings.
AD_KEYS = Table("ad_keys", {"ad_key": "string"}, searched_by=("ad_key",))
# Inherited entries may contain extra whitespace; the store's own entries are exact.
INHERITED_LEDGER = Table(
    "inherited_ledger",
    schemas.URL_LEDGER,
    required=schemas.REQUIRED_COLUMNS["url_ledger"],
)
# URLs from the inherited ledger, cleaned by the first run and reused by later runs.
INHERITED_URLS = Table("inherited_urls", {"url": "string"}, searched_by=("url",))
LEDGER = Table("ledger", schemas.URL_LEDGER, searched_by=("url",))
REJECTS = Table("rejects", schemas.REJECTED_PAGES)
RUNS = Table("runs", schemas.RUNS)

LATEST_LISTINGS = Table(
    "latest_listings",
    {
        "ad_key": "string",
        "first_seen": "timestamp_ntz",
        "was_stored": "boolean",
        "record_id": "bigint",
        **schemas.LISTINGS,
    },
    key=("ad_key",),
)

# Pending state for crawls that span multiple batches.
CRAWL_STARTS = Table(
    "crawl_starts",
    {"crawl_id": "bigint", "started_at": "timestamp_ntz"},
    key=("crawl_id",),
    ranged_by="crawl_id",
)
PENDING_LINKS = Table(
    "pending_links",
    {
        "crawl_id": "bigint",
        "page_no": "int",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "fetched": "boolean",
        "hrefs": "array<string>",
    },
    key=("crawl_id", "page_no"),
    ranged_by="crawl_id",
)
UNMATCHED_PAGES = Table(
    "unmatched_pages",
    {**schemas.PAGE_SNAPSHOTS, "batch_no": "bigint"},
    ranged_by="crawl_id",
)
OPEN_CRAWL_TABLES = (CRAWL_STARTS, PENDING_LINKS, UNMATCHED_PAGES)

# Job names used to track the progress of the streams that add listings.
INGEST_JOB = "ingest"
MERGE_JOB = "merge"

# Store metadata keys.
FINISHED_RUNS_KEY = "run_ids"
FINISHED_DAYS_KEY = "run_days"
MAX_INHERITED_RUN_ID_KEY = "inherited_run_id"
LISTINGS_DEDUPLICATED_KEY = "listings_are_distinct"
RECOVERED_FROM_KEY = "recovered_from"


def create_store(
    spark: SparkSession,
    path: str,
    listings: str | None = None,
    ledger: str | None = None,
) -> Store:
    """Create a store that references the Parquet tables of earlier runs in place."""
    store = Store(spark, path)
    if store.has(LISTINGS) or store.has(INHERITED_LEDGER):
        raise FileExistsError(f"There is already a store at {path}.")
    if listings:
        store.adopt(LISTINGS, listings)
    if ledger:
        store.adopt(INHERITED_LEDGER, ledger)
    store.commit()
    return store


def read_full_ledger(store: Store) -> DataFrame:
    """Return the union of the inherited ledger and the store's own ledger."""
    return clean_lines(store.read(INHERITED_LEDGER)).unionByName(store.read(LEDGER))


def read_attempted_urls(store: Store, batch: MaterializedFrame) -> DataFrame:
    """Read URLs and their hashes from the files of both ledgers that may match ``batch``."""
    ledger_urls = store.read_files_for(LEDGER, batch).select("url", KEY_HASH)
    if store.has(INHERITED_URLS):
        return ledger_urls.union(store.read_files_for(INHERITED_URLS, batch))
    return ledger_urls.union(
        clean_lines(store.read(INHERITED_LEDGER)).selectExpr("url", "xxhash64(url)")
    )


def ensure_inherited_urls(store: Store) -> None:
    """Build ``INHERITED_URLS`` if it is missing and there is an inherited ledger."""
    if store.has(INHERITED_LEDGER) and not store.has(INHERITED_URLS):
        rebuild_inherited_urls(store)


def rebuild_inherited_urls(store: Store) -> None:
    """Fully rebuild ``INHERITED_URLS`` from the inherited ledger."""
    entries = clean_lines(store.read(INHERITED_LEDGER))
    store.replace(INHERITED_URLS, entries.select("url").distinct())


def read_ad_keys(store: Store, batch: MaterializedFrame) -> DataFrame:
    """Read a superset of the stored ``ad_key`` values that match a row in ``batch``."""
    if _has_complete_ad_keys(store, store.folders(LISTINGS)):
        return store.read_files_for(AD_KEYS, batch)
    return with_ad_key(store.read(LISTINGS))


def update_ad_keys(store: Store) -> None:
    """Append the latest listings' keys to ``AD_KEYS``, or rebuild it if older keys are missing."""
    folders = store.folders(LISTINGS)
    if _has_complete_ad_keys(store, folders[:-1]):
        new_folders = folders[-1:]
        store.add(
            AD_KEYS,
            with_ad_key(store.read_files(LISTINGS, new_folders)),
            store.n_rows(new_folders),
        )
    else:
        rebuild_ad_keys(store)


def rebuild_ad_keys(store: Store) -> None:
    """Fully rebuild ``AD_KEYS`` from the listings."""
    n_rows = store.n_rows(store.folders(LISTINGS))
    store.replace(AD_KEYS, with_ad_key(store.read_files(LISTINGS)), n_rows)


def read_listings_with_ids(store: Store) -> DataFrame:
    """Read the listings with ``listing_id`` populated in every row, as reports require."""
    if not store.has(LISTINGS):
        raise FileNotFoundError(f"There are no listings at {store.path}.")
    return with_listing_ids(
        store.read(LISTINGS), ["run_id", *_SOURCE_POSITION_FIELDS]
    ).select(*schemas.LISTINGS)


def _has_complete_ad_keys(store: Store, listing_folders: list[str]) -> bool:
    """Check key completeness by row count, which suffices because listings are append-only."""
    return store.n_rows(store.folders(AD_KEYS)) == store.n_rows(listing_folders)
