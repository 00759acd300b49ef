"""Streaming jobs over page snapshots. Each returns a writer for the caller to start."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from homesift.functions.dates import truncate_to_hour
from homesift.functions.sql import exprs, quote, with_columns
from homesift.operators.extraction import explode_card_links, with_card_hrefs
from homesift.operators.pages import classify_pages, filter_index_pages
from homesift.operators.skew import (
    lookup_join,
    materialize_with_stats,
    anti_join_history,
)
from homesift.plans.ingest import add_daily_runs
from homesift.plans.open_crawls import ingest_partial_crawls
from homesift.schemas import SNAPSHOT_KEY
from homesift.site_profile import DEFAULT_RULES, DEFAULT_SITE, SiteProfile, SiteRules
from homesift.sources.listing_store import (
    INGEST_JOB,
    ensure_inherited_urls,
    read_attempted_urls,
)
from homesift.sources.store import Store, Table
from homesift.streaming.feeds import create_store_writer

_RESULT_CATEGORIES = ("ok", "gone", "throttled", "server_error", "other")
_HOURLY_COUNT_COLUMNS = ("n_fetches", *(f"n_{result}" for result in _RESULT_CATEGORIES))
_FETCH_FIELDS = {"crawl_id": "bigint", "url": "string", "fetched_at": "timestamp_ntz"}
_LINK_KEY = ("crawl_id", "url")
_MAX_FETCH_DELAY = "INTERVAL 24 HOURS"

URL_QUEUE = Table(
    "url_queue", {"url": "string", "crawl_id": "bigint"}, searched_by=("url",)
)
FETCH_RESULTS = Table(
    "fetch_results",
    {**_FETCH_FIELDS, "page_kind": "string", "result": "string"},
    ranged_by="crawl_id",
)
HOURLY_HEALTH = Table(
    "hourly_health",
    {
        "hour_start": "timestamp_ntz",
        "page_kind": "string",
        **dict.fromkeys(_HOURLY_COUNT_COLUMNS, "bigint"),
    },
    key=("hour_start", "page_kind"),
)
SIGHTINGS = Table(
    "sightings", {**_FETCH_FIELDS, "is_link": "boolean"}, ranged_by="crawl_id"
)
LINK_DELAYS = Table(
    "link_delays",
    {
        "crawl_id": "bigint",
        "url": "string",
        "linked_at": "timestamp_ntz",
        "page_at": "timestamp_ntz",
    },
    key=_LINK_KEY,
)


def ingest_crawls(
    snapshots: DataFrame,
    store_path: str,
    rules: SiteRules = DEFAULT_RULES,
    in_pieces: bool = False,
) -> DataStreamWriter:
    """Ingest crawls as they arrive, with one run per crawl day in each batch.

    The backup is refreshed before every batch, so a restore rolls back only the last batch. Set
    ``in_pieces`` if a crawl can span multiple batches; the store then retains its pending links and
    unmatched pages for later batches. No file is read by more than one batch.
    """
    process_batch = (
        ingest_partial_crawls if in_pieces else partial(add_daily_runs, streamed=True)
    )
    return create_store_writer(
        snapshots, store_path, INGEST_JOB, partial(process_batch, rules=rules)
    )


def queue_new_urls(
    snapshots: DataFrame,
    store_path: str,
    site: SiteProfile = DEFAULT_SITE,
    ledger_store: str | None = None,
) -> DataStreamWriter:
    """Append linked URLs to ``URL_QUEUE``, skipping those already queued or in the ledger.

    To run concurrently with the ingest job, give this job its own store and pass the ingest store's
    path as ``ledger_store``, which is accessed read-only.
    """

    def process_batch(store: Store, links: DataFrame) -> None:
        urls = materialize_with_stats(
            links.groupBy("url").agg(*exprs("min(crawl_id) AS crawl_id"))
        )
        ledger = Store(store.spark, ledger_store) if ledger_store else store
        attempted_urls = read_attempted_urls(ledger, urls)
        known_urls = attempted_urls.union(
            store.read_files_for(URL_QUEUE, urls).select(*attempted_urls.columns)
        )
        store.add(URL_QUEUE, anti_join_history(urls, known_urls, ["url"]))
        ensure_inherited_urls(store)

    pages = with_card_hrefs(filter_index_pages(snapshots, site).filter("fetched"), site)
    links = explode_card_links(pages.select("crawl_id", "hrefs"), site)
    return create_store_writer(links, store_path, "new_urls", process_batch)


def monitor_fetch_health(
    snapshots: DataFrame, store_path: str, site: SiteProfile = DEFAULT_SITE
) -> DataStreamWriter:
    """Maintain hourly fetch counts in ``HOURLY_HEALTH``.

    Fetches are deduplicated and counted by event time, no matter how late they arrive.
    """

    def process_batch(store: Store, fetches: DataFrame) -> None:
        distinct_fetches = materialize_with_stats(
            fetches.distinct(), span_of="crawl_id"
        )
        new_fetches = anti_join_history(
            distinct_fetches,
            store.read_files_for(FETCH_RESULTS, distinct_fetches),
            SNAPSHOT_KEY,
        )
        new_counts = store.add(FETCH_RESULTS, new_fetches).selectExpr(
            f"{truncate_to_hour('fetched_at')} AS hour_start",
            "page_kind",
            "1L AS n_fetches",
            *(
                f"if(result = '{result}', 1L, 0L) AS n_{result}"
                for result in _RESULT_CATEGORIES
            ),
        )
        affected_keys = materialize_with_stats(
            new_counts.select(*HOURLY_HEALTH.key).distinct()
        )
        combined_counts = new_counts.unionByName(
            store.read_matching(HOURLY_HEALTH, affected_keys)
        )
        sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in _HOURLY_COUNT_COLUMNS))
        store.add(
            HOURLY_HEALTH, combined_counts.groupBy(*HOURLY_HEALTH.key).agg(*sum_exprs)
        )

    fetches = classify_pages(snapshots, site).selectExpr(
        *SNAPSHOT_KEY,
        "if(page_no IS NULL, 'ad', 'index') AS page_kind",
        """CASE WHEN fetched THEN 'ok'
                WHEN status IN (404, 410) THEN 'gone'
                WHEN status = 429 THEN 'throttled'
                WHEN status BETWEEN 500 AND 599 THEN 'server_error'
                ELSE 'other' END AS result""",
    )
    return create_store_writer(fetches, store_path, "fetch_health", process_batch)


def match_links_to_pages(
    snapshots: DataFrame, store_path: str, site: SiteProfile = DEFAULT_SITE
) -> DataStreamWriter:
    """Track the first link time and the first subsequent fetch time for each crawl and URL.

    A late-arriving link with an earlier timestamp can change or invalidate a match, which a
    stream-stream join could not retract. Instead, matches for the URLs in each batch are recomputed
    from their full history in ``SIGHTINGS``.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        affected_keys = store.add(SIGHTINGS, batch).select(*_LINK_KEY).distinct()
        affected_keys = materialize_with_stats(affected_keys, span_of="crawl_id")
        event_history = store.read_files_for(SIGHTINGS, affected_keys)
        links = lookup_join(event_history, affected_keys, _LINK_KEY).filter("is_link")
        first_links = links.groupBy(*_LINK_KEY).agg(
            *exprs("min(fetched_at) AS linked_at")
        )
        linked_events = lookup_join(
            event_history,
            materialize_with_stats(first_links, span_of="crawl_id"),
            _LINK_KEY,
        )
        is_matching_fetch = f"NOT is_link AND fetched_at BETWEEN linked_at AND linked_at + {_MAX_FETCH_DELAY}"
        page_at = f"min(fetched_at) FILTER (WHERE {is_matching_fetch}) AS page_at"
        store.add(
            LINK_DELAYS,
            linked_events.groupBy(*_LINK_KEY, "linked_at").agg(*exprs(page_at)),
        )

    # Each snapshot yields a fetch event for its own URL (position 0) and a link event per linked URL.
    pages = classify_pages(snapshots, site).filter("fetched")
    pages = with_card_hrefs(
        with_columns(pages, html="if(page_no IS NULL, '', html)"), site
    )
    urls = f"array(url) || transform(hrefs, href -> {quote(site.base_url)} || href)"
    url_events = (
        pages.selectExpr(
            "crawl_id", "fetched_at", f"posexplode({urls}) AS (place, url)"
        )
        .filter("url IS NOT NULL")
        .selectExpr(*SNAPSHOT_KEY, "place > 0 AS is_link")
    )
    return create_store_writer(url_events, store_path, "link_delays", process_batch)


def link_delays(store: Store) -> DataFrame:
    """Return the links fetched within ``_MAX_FETCH_DELAY``, with their ``delay_seconds``."""
    fetched_links = store.read(LINK_DELAYS).filter("page_at IS NOT NULL")
    delay = "CAST(page_at - linked_at AS INTERVAL SECOND)"
    return with_columns(
        fetched_links, delay_seconds=f"double(CAST({delay} AS decimal(18, 6)))"
    )
