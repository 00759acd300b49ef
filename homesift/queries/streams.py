"""Streaming queries. Each replays a table in several deliveries, restarting between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.sql import exprs
from homesift.operators.merging import with_ad_key
from homesift.operators.skew import lookup_join
from homesift.plans.drills import run_rewind_drill, run_rollback_drill
from homesift.plans.open_crawls import read_pending_links, read_unmatched_pages
from homesift.plans.records import CLEAN_RECORDS, QUARANTINE
from homesift.queries import views
from homesift.queries.ingestion import create_seeded_store
from homesift.session import new_work_path
from homesift.sources.listing_store import LEDGER, LISTINGS, RUNS, create_store
from homesift.sources.store import Store
from homesift.sources.tables import InputTables
from homesift.streaming import crawls, records
from homesift.streaming.replay import (
    split_round_robin,
    split_by_day_range,
    split_by_url,
    split_by_record_range,
    replay,
    replay_with_failover,
)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest crawls as a stream and return the new listings with the day each was added."""
    tables = InputTables(spark, data_dir)
    job = partial(crawls.ingest_crawls, rules=tables.rules())
    store = replay(
        split_by_day_range(tables.page_snapshots()),
        job,
        create_seeded_store(spark, tables).path,
    )
    new_listings = lookup_join(
        store.read(LISTINGS), store.read(RUNS).select("run_id", "run_day"), ["run_id"]
    )
    return with_ad_key(new_listings).selectExpr(
        "ad_key", "run_day", "url", "fetched_at", *views.CLEAN_AD_COLUMNS
    )


def ingest_crawl_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest crawls split across deliveries and return each new URL's state and added ad key."""
    tables = InputTables(spark, data_dir)
    job = partial(crawls.ingest_crawls, rules=tables.rules(), in_pieces=True)
    store = replay(
        split_by_url(tables.page_snapshots()),
        job,
        create_seeded_store(spark, tables).path,
    )
    new_listings = with_ad_key(store.read(LISTINGS).filter("crawl_id IS NOT NULL"))
    url_states = (
        store.read(LEDGER)
        .selectExpr("url", "outcome AS state", "string(NULL) AS ad_key")
        .union(new_listings.selectExpr("url", "NULL", "ad_key"))
        .union(read_pending_links(store).selectExpr("url", "'pending_link'", "NULL"))
        .union(
            read_unmatched_pages(store).selectExpr("url", "'unmatched_page'", "NULL")
        )
    )
    return url_states.groupBy("url").agg(
        *exprs("min(state) AS state", "min(ad_key) AS ad_key")
    )


def rewind_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reader-visible state as the last micro-batch is undone by a restore and replayed."""
    tables = InputTables(spark, data_dir)
    return run_rewind_drill(
        tables.page_snapshots(), create_seeded_store(spark, tables).path, tables.rules()
    )


def roll_back_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reader-visible state as the last two days are rolled back together and replayed."""
    tables = InputTables(spark, data_dir)
    store = create_seeded_store(spark, tables)
    return run_rollback_drill(
        tables.page_snapshots(), store.path, n_days=2, rules=tables.rules()
    )


def stream_merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the listings, deduplicating each micro-batch against stored ad keys."""
    tables = InputTables(spark, data_dir)
    store = create_store(spark, new_work_path(spark, "store"), tables.path("listings"))
    job = partial(records.merge_records, vocabulary=tables.vocabulary())
    store = replay(
        split_by_record_range(tables.raw_listings(), n_deliveries=6), job, store.path
    )
    return with_ad_key(store.read(LISTINGS)).selectExpr(*views.MERGED_LISTING_COLUMNS)


def stream_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch queue with one row per new ad URL, from the first page that linked to it."""
    tables = InputTables(spark, data_dir)
    snapshots = split_round_robin(tables.snapshots_to_parse())
    store = replay(
        snapshots, crawls.queue_new_urls, create_seeded_store(spark, tables).path
    )
    return store.read(crawls.URL_QUEUE)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch results by hour to reveal outages, throttling and dead links."""
    snapshots = split_round_robin(InputTables(spark, data_dir).page_snapshots())
    store = replay(
        snapshots, crawls.monitor_fetch_health, new_work_path(spark, "store")
    )
    return store.read(crawls.HOURLY_HEALTH)


def stream_link_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between discovering each link and fetching its page."""
    snapshots = split_round_robin(InputTables(spark, data_dir).snapshots_to_parse())
    store = replay(
        snapshots, crawls.match_links_to_pages, new_work_path(spark, "store")
    )
    return crawls.link_delays(store)


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record exactly once, either cleaned or with its quarantine reason."""
    tables = InputTables(spark, data_dir)
    job = partial(records.clean_records, vocabulary=tables.vocabulary())
    store = replay(
        split_round_robin(tables.raw_listings()), job, new_work_path(spark, "store")
    )
    return _union_clean_and_quarantined(store)


def failover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record exactly once, despite a failover to a lagging mirror."""
    tables = InputTables(spark, data_dir)
    job = partial(records.clean_records, vocabulary=tables.vocabulary())
    feed = split_round_robin(tables.raw_listings())
    return _union_clean_and_quarantined(
        replay_with_failover(feed, job, new_work_path(spark, "failover"))
    )


def stream_price_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ad's current price, cuts and increases, ordering late records by event time."""
    feed = split_round_robin(InputTables(spark, data_dir).raw_listings())
    store = replay(feed, records.track_prices, new_work_path(spark, "store"))
    return store.read(records.TRACKED_PRICES).drop("last_record_id")


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming offers priced far below the typical level for their location."""
    tables = InputTables(spark, data_dir)
    job = partial(
        records.alert_on_bargains,
        listings=tables.listings(),
        vocabulary=tables.vocabulary(),
    )
    store = replay(
        split_round_robin(tables.raw_listings()), job, new_work_path(spark, "store")
    )
    return store.read(records.ALERTS)


def _union_clean_and_quarantined(store: Store) -> DataFrame:
    value_columns = ("transaction", "price", "area", "price_per_sqm", "upload_date")
    return (
        store.read(QUARANTINE)
        .select("record_id", "reject_reason", "code")
        .unionByName(
            store.read(CLEAN_RECORDS).select("record_id", "code", *value_columns), True
        )
    )
