"""Queries for end-to-end ingestion runs and their individual steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homesift.operators import discovery, pages
from homesift.operators.ledger import clean_lines, get_seen_urls, find_unattempted_urls
from homesift.operators.merging import with_ad_key
from homesift.operators.skew import materialize_with_stats
from homesift.plans import fetcher, ingest, mirroring
from homesift.plans.archive import write_offers
from homesift.plans.drills import run_recovery_drill, run_restore_drill
from homesift.queries import views
from homesift.session import new_work_path
from homesift.site_profile import SiteRules
from homesift.sources import ledger_files
from homesift.sources.listing_store import (
    LEDGER,
    LISTINGS,
    RUNS,
    ensure_inherited_urls,
    read_attempted_urls,
    create_store,
)
from homesift.sources.snapshots import read_snapshots, write_snapshots_json
from homesift.sources.store import Store
from homesift.sources.tables import InputTables
from homesift.streaming.replay import split_by_day_range


def create_seeded_store(spark: SparkSession, tables: InputTables) -> Store:
    """Create a store seeded with the input listings and ledger."""
    folder = new_work_path(spark, "store")
    return create_store(
        spark, folder, tables.path("listings"), tables.path("url_ledger")
    )


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored crawls in a single run and return the resulting listings."""
    tables = InputTables(spark, data_dir)
    store = create_seeded_store(spark, tables)
    run_id = ingest.next_run_id(store)
    store = ingest.ingest(
        tables.snapshots_to_parse(), store.path, run_id, tables.rules()
    )
    listings = with_ad_key(store.read(LISTINGS))
    return listings.selectExpr(
        "ad_key", "listing_id", "url", "fetched_at", *views.CLEAN_AD_COLUMNS
    )


def ingest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental ingest per crawl day and return the counts for each run."""
    tables = InputTables(spark, data_dir)
    store = create_seeded_store(spark, tables)
    store = ingest.ingest_by_day(
        tables.snapshots_to_parse(), store.path, tables.rules()
    )
    return store.read(RUNS)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reader-visible state as a run is interrupted between writes, resumed and rerun."""
    tables = InputTables(spark, data_dir)
    store = create_seeded_store(spark, tables)
    run_id = ingest.next_run_id(store)
    return run_recovery_drill(
        tables.snapshots_to_parse(), store.path, run_id, tables.rules()
    )


def restore_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reader-visible state as a run is committed, undone by a backup restore and rerun."""
    tables = InputTables(spark, data_dir)
    store = create_seeded_store(spark, tables)
    run_id = ingest.next_run_id(store)
    return run_restore_drill(
        tables.snapshots_to_parse(), store.path, run_id, tables.rules()
    )


def recover_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of each crawl day, if the later half is run on a store made from a mirror."""
    tables = InputTables(spark, data_dir)
    snapshots = tables.snapshots_to_parse()
    rules = tables.rules()
    first_half = (
        split_by_day_range(snapshots, n_deliveries=2)
        .filter("delivery = 0")
        .drop("delivery")
    )
    mirror_path = new_work_path(spark, "mirror")
    store = ingest.ingest_by_day(
        first_half, create_seeded_store(spark, tables).path, rules
    )
    mirroring.mirror_store(store, mirror_path)
    store = mirroring.recover_store(spark, mirror_path, new_work_path(spark, "store"))
    return ingest.ingest_by_day(snapshots, store.path, rules).read(RUNS)


def rebuild_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the deduplicated offers and their unit prices from the page archive alone."""
    tables = InputTables(spark, data_dir)
    folder = new_work_path(spark, "offers")
    return write_offers(tables.snapshots_to_parse(), folder, tables.rules())


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip snapshots through JSON Lines and classify them by page type and fetch status."""
    folder = new_work_path(spark, "snapshots")
    write_snapshots_json(
        InputTables(spark, data_dir).snapshots_to_parse(), f"{folder}/json"
    )
    snapshots = read_snapshots(spark, f"{folder}/json", "json", f"{folder}/unreadable")
    return pages.classify_pages(snapshots).selectExpr(
        "* EXCEPT (html)", "length(html) AS html_chars"
    )


def index_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index pages that the fetcher must request for each planned crawl."""
    plan = InputTables(spark, data_dir).crawl_plan()
    return fetcher.write_index_requests(plan, new_work_path(spark, "requests"))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated URLs that earlier runs attempted."""
    path = InputTables(spark, data_dir).path("url_ledger")
    return get_seen_urls(ledger_files.read_ledger(spark, path))


def pagination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's index pages before its first empty, failed or missing page."""
    covered_pages = discovery.compute_coverage(
        InputTables(spark, data_dir).snapshots_to_parse()
    ).pages
    return covered_pages.selectExpr(
        "crawl_id", "page_no", "fetched_at", "size(hrefs) AS n_cards"
    )


def discover_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the work list of linked but unattempted ad URLs, with where each was first seen."""
    tables = InputTables(spark, data_dir)
    folder = new_work_path(spark, "work-list")
    seen_urls = clean_lines(tables.url_ledger())
    return fetcher.write_work_list(tables.snapshots_to_parse(), seen_urls, folder)


def unattempted_feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed URLs that no run has attempted, using the ledger index."""
    tables = InputTables(spark, data_dir)
    store = create_store(
        spark, new_work_path(spark, "store"), ledger=tables.path("url_ledger")
    )
    ensure_inherited_urls(store)
    store.commit()
    return find_unattempted_urls(
        tables.raw_listings(), partial(read_attempted_urls, store)
    )


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new URL to its stored page, marking URLs that await a fetch as pending."""
    tables = InputTables(spark, data_dir)
    links = discovery.extract_covered_links(tables.snapshots_to_parse())
    new_links = materialize_with_stats(
        discovery.find_new_links(links, clean_lines(tables.url_ledger()))
    )
    return discovery.attach_pages(new_links, tables.page_snapshots()).selectExpr(
        "url",
        "CASE fetched WHEN true THEN 'fetched' WHEN false THEN 'fetch_failed' ELSE 'pending' END"
        " AS state",
        "page_crawl_id",
        "fetched_at",
        "status",
        "length(html) AS html_chars",
    )


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run's attempted URLs and outcomes to the ledger, and return those entries."""
    tables = InputTables(spark, data_dir)
    store = create_store(
        spark, new_work_path(spark, "store"), ledger=tables.path("url_ledger")
    )
    run_id = ingest.next_run_id(store)
    rules = SiteRules(labels=tables.labels())
    work_list = ingest.work_list(store, tables.snapshots_to_parse(), run_id, rules.site)
    ingest.record_attempts(
        store,
        ingest.parse_and_validate_pages(work_list, tables.page_snapshots(), rules),
        [run_id],
    )
    store.commit()
    return store.read(LEDGER)
