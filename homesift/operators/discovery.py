"""Discover new ad URLs in crawled index pages and select the best snapshot of each."""

from collections.abc import Sequence
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.operators.extraction import explode_card_links, with_card_hrefs
from homesift.operators.pages import (
    IS_FETCHED,
    best_snapshot,
    filter_index_pages,
    mark_index_pages,
)
from homesift.operators.positions import (
    can_fetch_by_position,
    fetch_by_position,
    have_distinct_positions,
)
from homesift.operators.skew import (
    HistorySource,
    MaterializedFrame,
    first_per_key,
    lookup_join,
    get_candidate_keys,
    materialize_with_stats,
    prefilter_history,
    anti_join_history,
    saved,
)
from homesift.schemas import SNAPSHOT_KEY
from homesift.site_profile import DEFAULT_SITE, SiteProfile

# Link discovery order, used as the tie-breaker between ads with the same code.
LINK_ORDER = ("crawl_id", "page_no", "link_pos")
# Sorting is fast only when keys differ in their first eight bytes, and URLs all share a prefix.
_URL_HASH = "xxhash64(url) AS url_hash"
_LINKS_PER_TASK = 50_000


class CrawlCoverage(NamedTuple):
    """The index pages each crawl covered and the reason it stopped."""

    # The covered index pages, with the ``hrefs`` of their cards.
    pages: DataFrame
    # One row per crawl that has an index page, with ``n_pages`` covered and the ``stop_reason``.
    stops: DataFrame


class DatedCrawls(NamedTuple):
    """The links and start times of the crawls in a set of snapshots."""

    # The links on the covered index pages, each with its crawl's ``started_at``.
    links: DataFrame
    # The earliest fetch time of each ``crawl_id``, as ``started_at``.
    starts: MaterializedFrame
    # The distinct crawl start dates, sorted.
    days: list[str]


def compute_coverage(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> CrawlCoverage:
    """Compute each crawl's coverage, from page 1 up to its first empty, failed or missing page.

    Later pages are excluded even if they contain cards.
    """
    pages = _select_best_index_pages(parse_index_pages(snapshots, site))
    crawl_stats = materialize_with_stats(_crawls(pages).drop("started_at"))
    return CrawlCoverage(_filter_covered_pages(pages, crawl_stats), crawl_stats.rows)


def get_dated_crawls(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DatedCrawls:
    """Compute each crawl's start time and coverage in the same pass."""
    return build_dated_crawls(
        _select_best_index_pages(parse_index_pages(snapshots, site)), snapshots, site
    )


def get_dated_crawls_and_keys(
    snapshots: DataFrame, site: SiteProfile
) -> tuple[DatedCrawls, DataFrame]:
    """Return the dated crawls and the materialized keys of all snapshots, using a single scan."""
    pages = mark_index_pages(snapshots, site)
    pages = with_columns(pages, html="if(fetched AND page_no IS NOT NULL, html, NULL)")
    fetches = saved(with_card_hrefs(pages, site).drop("html", "status"))
    best_pages = _select_best_index_pages(fetches.filter("page_no IS NOT NULL"))
    return build_dated_crawls(best_pages, fetches, site), fetches.select(*SNAPSHOT_KEY)


def build_dated_crawls(
    pages: DataFrame, fetches: DataFrame, site: SiteProfile
) -> DatedCrawls:
    """Build ``DatedCrawls`` from parsed index pages and fetch times.

    ``pages`` is the output of ``parse_index_pages``, reduced to the best snapshot of each page and
    materialized.
    """
    days_expr = "sort_array(collect_set(string(date(started_at))))"
    crawls = materialize_with_stats(
        _crawls(pages, fetches), span_of="crawl_id", figures=[days_expr]
    )
    start_times = crawls._replace(rows=crawls.rows.select("crawl_id", "started_at"))
    return DatedCrawls(
        explode_card_links(_filter_covered_pages(pages, crawls), site),
        start_times,
        list(crawls.figures[0]),
    )


def extract_covered_links(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the links on all covered index pages."""
    return explode_card_links(compute_coverage(snapshots, site).pages, site)


def find_new_links(links: DataFrame, seen_urls: HistorySource) -> DataFrame:
    """Return the first occurrence of each URL that is not in ``seen_urls``."""
    links = links.selectExpr(_URL_HASH, "url", *LINK_ORDER)
    first_links = first_per_key(links, ["url_hash", "url"], LINK_ORDER).drop("url_hash")
    return anti_join_history(materialize_with_stats(first_links), seen_urls, ["url"])


def find_new_links_by_run(
    links: DataFrame, snapshots: DataFrame, seen_urls: HistorySource
) -> DataFrame:
    """Apply ``find_new_links`` per ``run_id``, as if the runs were processed sequentially.

    A URL is new in every run that links to it, up to and including the first that also has a
    snapshot of it, where ``has_page`` is true. This is resolved without reading page bodies, so
    only one body per URL has to be parsed.
    """
    links = materialize_with_stats(
        links.select("run_id", "url", *LINK_ORDER), broadcast_columns=["url"]
    )
    url_sources = [
        links.rows.selectExpr(
            "url", "run_id", f"struct({', '.join(LINK_ORDER)}) AS link"
        ),
        prefilter_history(snapshots, links, ["url"]).selectExpr(
            "url", "run_id", "true AS has_page"
        ),
        get_candidate_keys(seen_urls, links, ["url"]).selectExpr(
            "url", "true AS is_seen"
        ),
    ]
    per_run_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), url_sources)
        .groupBy(*exprs(_URL_HASH), "url", "run_id")
        .agg(
            *exprs(
                "min(link) AS link",
                "any(has_page) AS has_page",
                "any(is_seen) AS is_seen",
            )
        )
    )
    flagged_df = with_columns(
        per_run_df.filter("link IS NOT NULL OR is_seen"),
        is_new="any(is_seen) OVER (PARTITION BY url_hash, url) IS NULL",
        last_run_id="min(if(has_page, run_id, NULL)) OVER (PARTITION BY url_hash, url)",
    )
    new_links = flagged_df.filter("is_new AND run_id <= coalesce(last_run_id, run_id)")
    return new_links.selectExpr(
        "run_id", "url", "link.*", "has_page IS NOT NULL AS has_page"
    )


def attach_pages(
    links: MaterializedFrame,
    snapshots: DataFrame,
    scope: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join each link to the best snapshot of its URL, whose crawl ID becomes ``page_crawl_id``.

    A link without a snapshot is pending and has a null ``fetched``. Page bodies are shuffled once,
    with each task emitting at most one per linked URL. If the links are too large to broadcast,
    Parquet-backed snapshots are selected by key first, and the scan outputs only their bodies.
    """
    join_keys = [*scope, "url"]
    pages = snapshots.withColumnRenamed("crawl_id", "page_crawl_id")
    pages = with_columns(pages, fetched=IS_FETCHED)
    if how == "inner" and links.fits_broadcast:
        return best_snapshot(
            lookup_join(pages, links, join_keys), join_keys, "page_crawl_id"
        )

    def select_best_linked_pages(candidates: DataFrame) -> DataFrame:
        best_pages = best_snapshot(
            prefilter_history(candidates, links, join_keys), join_keys, "page_crawl_id"
        )
        return best_pages.join(links.rows, join_keys, "left_semi")

    if not links.fits_broadcast and can_fetch_by_position(pages):
        pages = fetch_by_position(pages, select_best_linked_pages)
        if how == "inner" and have_distinct_positions(snapshots):
            return _shuffle_hash_join(links, pages, join_keys)
    else:
        pages = prefilter_history(pages, links, join_keys)
    return links.rows.join(
        best_snapshot(pages, join_keys, "page_crawl_id").hint("merge"), join_keys, how
    )


def parse_index_pages(snapshots: DataFrame, site: SiteProfile) -> DataFrame:
    """Return the index page snapshots, with each body replaced by the ``hrefs`` of its cards."""
    pages = with_columns(
        filter_index_pages(snapshots, site), html="if(fetched, html, NULL)"
    )
    return with_card_hrefs(pages, site).drop("html", "status")


def _shuffle_hash_join(
    links: MaterializedFrame, pages: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join one page per key to the links. Tasks hold only a bounded build side of links in memory."""
    n_cores = pages.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(ceil(links.n_rows / (_LINKS_PER_TASK * n_cores)), 1)
    partitioned_links = links.rows.repartition(n_partitions, *join_keys).hint(
        "shuffle_hash"
    )
    return partitioned_links.join(
        pages.repartition(n_partitions, *join_keys), join_keys
    )


def _select_best_index_pages(pages: DataFrame) -> DataFrame:
    return saved(best_snapshot(pages, ["crawl_id", "page_no"]).drop("url"))


def _filter_covered_pages(pages: DataFrame, crawls: MaterializedFrame) -> DataFrame:
    covered_pages = lookup_join(pages, crawls, ["crawl_id"]).filter(
        "page_no <= n_pages"
    )
    return covered_pages.drop("fetched", "n_pages", "stop_reason")


def _crawls(pages: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Find each crawl's first bad page and earliest fetch time.

    Uses aggregation so that no task has to hold an entire crawl. Every page also emits placeholder
    rows for page 1 and the next page; a placeholder with no matching page marks a missing page.
    """
    state_expr = """CASE WHEN NOT fetched THEN 'page_failed'
                    WHEN size(hrefs) = 0 THEN 'end_of_list' ELSE 'good' END"""
    stack_expr = f"stack(3, page_no, {state_expr}, page_no + 1, NULL, 1, NULL) AS (page_no, state)"
    page_states = pages.selectExpr("crawl_id", "fetched_at", stack_expr)
    if snapshots is not None:
        fetches = snapshots.select("crawl_id", "fetched_at")
        page_states = page_states.unionByName(fetches, allowMissingColumns=True)
    bad_page_expr = "if(state = 'good', NULL, page_no)"
    return (
        page_states.groupBy("crawl_id", "page_no")
        .agg(
            *exprs(
                "coalesce(max(state), 'page_missing') AS state",
                "min(fetched_at) AS earliest",
            )
        )
        .groupBy("crawl_id")
        .agg(
            *exprs(
                f"min({bad_page_expr}) - 1 AS n_pages",
                f"min_by(state, {bad_page_expr}) AS stop_reason",
                "min(earliest) AS started_at",
            )
        )
    )
