"""Incrementally ingest crawls that span multiple batches, without re-reading earlier batches.

A link and its page can arrive in either order, and a link is eligible only once all preceding index
pages have arrived. For each open crawl, the store therefore keeps the state later batches may need:

- the start time, which determines the date of its runs;
- the index pages, reduced to links that no run has attempted;
- the bodies of ad pages that no run has attempted because they have no eligible link yet.

Processing a batch is then equivalent to a run over all batches so far, but each body is parsed once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, quote, with_columns
from homesift.operators.discovery import build_dated_crawls, parse_index_pages
from homesift.operators.extraction import explode_card_links
from homesift.operators.pages import IS_FETCHED, filter_ad_pages, best_snapshot
from homesift.operators.skew import (
    MaterializedFrame,
    get_distinct_candidate_keys,
    lookup_join,
    materialize_with_stats,
    anti_join_history,
    saved,
)
from homesift.plans.ingest import plan_daily_runs, execute_runs
from homesift.schemas import PAGE_SNAPSHOTS
from homesift.session import run_concurrently
from homesift.site_profile import DEFAULT_RULES, DEFAULT_SITE, SiteProfile, SiteRules
from homesift.sources.listing_store import (
    CRAWL_STARTS,
    PENDING_LINKS,
    UNMATCHED_PAGES,
    read_attempted_urls,
)
from homesift.sources.store import Store

_CRAWL_KEY = ["crawl_id"]


def ingest_partial_crawls(
    store: Store, pieces: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> None:
    """Write one run per crawl day for a batch of partial crawl snapshots, without committing."""
    first_fetches = pieces.groupBy(*_CRAWL_KEY).agg(
        *exprs("min(fetched_at) AS fetched_at")
    )
    batch_crawls = materialize_with_stats(first_fetches, span_of="crawl_id")
    if not batch_crawls.n_rows:
        return
    index_pages = parse_index_pages(pieces, rules.site).select(*PENDING_LINKS.schema)
    index_pages = index_pages.union(
        store.read_matching(PENDING_LINKS, batch_crawls, _CRAWL_KEY)
    )
    index_pages = saved(best_snapshot(index_pages, PENDING_LINKS.key))
    start_times = batch_crawls.rows.union(
        store.read_matching(CRAWL_STARTS, batch_crawls)
    )

    def look_up_seen_urls() -> tuple[MaterializedFrame, DataFrame]:
        linked_urls = explode_card_links(index_pages, rules.site).select("url")
        urls = materialize_with_stats(
            linked_urls.union(
                filter_ad_pages(pieces, rules.site).select("url")
            ).distinct()
        )
        return urls, saved(
            get_distinct_candidate_keys(
                partial(read_attempted_urls, store), urls, ["url"]
            )
        )

    crawls, (urls, seen_urls) = run_concurrently(
        store.spark,
        partial(build_dated_crawls, index_pages, start_times, rules.site),
        look_up_seen_urls,
    )
    buffered_pages = lookup_join(
        store.read_files_for(UNMATCHED_PAGES, batch_crawls),
        batch_crawls,
        _CRAWL_KEY,
        "left_semi",
    )
    runs = plan_daily_runs(store, crawls, _snapshots(pieces, buffered_pages), seen_urls)
    # Join on URLs alone first, so page bodies are read only from batches that contain a match.
    matched_pages = lookup_join(
        buffered_pages, runs.work._replace(rows=runs.work.rows.select("url")), ["url"]
    )
    matched_batches = materialize_with_stats(
        matched_pages.select("batch_no").distinct(), span_of="batch_no"
    )
    execute_runs(
        store,
        runs,
        _snapshots(pieces, buffered_pages.filter(matched_batches.span)),
        rules,
    )

    attempted_urls = seen_urls.union(runs.work.rows.select("url"))
    pending_urls = materialize_with_stats(
        urls.rows.join(attempted_urls, "url", "left_anti")
    )
    run_concurrently(
        store.spark,
        lambda: store.add(CRAWL_STARTS, crawls.starts.rows),
        lambda: store.add(
            PENDING_LINKS, _mask_other_links(pending_urls, index_pages, rules.site)
        ),
        lambda: store.add(
            UNMATCHED_PAGES, _select_pages_for_urls(pending_urls, pieces, store.version)
        ),
    )


def read_pending_links(store: Store, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return links in open crawls whose ad page or a preceding index page has not arrived yet."""
    links = explode_card_links(store.read(PENDING_LINKS), site)
    return _filter_unattempted(
        store, links.select("crawl_id", "page_no", "link_pos", "url")
    )


def read_unmatched_pages(store: Store) -> DataFrame:
    """Return snapshots in open crawls that have not been matched to a link yet."""
    return _filter_unattempted(store, store.read(UNMATCHED_PAGES))


def close_crawls(store: Store, before: date) -> None:
    """Expire the state of crawls that started before the given date, and drop all matched pages.

    Late-arriving data for a closed crawl is treated as a new crawl.
    """
    if not store.has(CRAWL_STARTS):
        return
    start_times = store.read(CRAWL_STARTS).filter(
        f"date(started_at) >= DATE '{before}'"
    )
    open_crawls = materialize_with_stats(
        store.replace(CRAWL_STARTS, start_times), span_of="crawl_id"
    )
    for table, df in (
        (PENDING_LINKS, store.read(PENDING_LINKS)),
        (UNMATCHED_PAGES, read_unmatched_pages(store)),
    ):
        store.replace(table, lookup_join(df, open_crawls, _CRAWL_KEY, "left_semi"))
    store.commit()


def _snapshots(pieces: DataFrame, buffered_pages: DataFrame) -> DataFrame:
    return pieces.select(*PAGE_SNAPSHOTS).union(buffered_pages.select(*PAGE_SNAPSHOTS))


def _mask_other_links(
    urls: MaterializedFrame, index_pages: DataFrame, site: SiteProfile
) -> DataFrame:
    """Return the index pages with every link not in ``urls`` replaced by null."""
    page_columns = [name for name in PENDING_LINKS.schema if name != "hrefs"]
    cards = index_pages.selectExpr(
        *page_columns, "posexplode_outer(hrefs) AS (link_pos, href)"
    )
    cards = with_columns(cards, link=f"{quote(site.base_url)} || href")
    links = urls._replace(rows=urls.rows.selectExpr("url AS link", "true AS is_kept"))
    card_expr = (
        "if(link_pos IS NULL, NULL, struct(link_pos, if(is_kept, href, NULL) AS href))"
    )
    hrefs_expr = f"sort_array(collect_list({card_expr})).href AS hrefs"
    return (
        lookup_join(cards, links, ["link"], "left")
        .groupBy(*page_columns)
        .agg(*exprs(hrefs_expr))
    )


def _select_pages_for_urls(
    urls: MaterializedFrame, pieces: DataFrame, batch_no: int
) -> DataFrame:
    pages = lookup_join(pieces, urls, ["url"], "left_semi")
    pages = with_columns(pages, fetched=IS_FETCHED, batch_no=f"{batch_no}L")
    return best_snapshot(pages, ["crawl_id", "url"])


def _filter_unattempted(store: Store, df: DataFrame) -> DataFrame:
    unattempted_urls = anti_join_history(
        materialize_with_stats(df.select("url").distinct()),
        partial(read_attempted_urls, store),
        ["url"],
    )
    return lookup_join(df, unattempted_urls, ["url"], "left_semi")
