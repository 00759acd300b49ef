"""Classify and deduplicate page snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homesift.functions.sql import quote, with_columns
from homesift.functions.urls import parse_index_page_no, build_index_url
from homesift.operators.skew import first_per_key
from homesift.schemas import PAGE_KIND, SNAPSHOT_KEY
from homesift.site_profile import DEFAULT_SITE, SiteProfile

# An empty body counts as fetched; other success codes, such as 203, don't.
IS_FETCHED = "status <=> 200 AND html IS NOT NULL"


def build_index_requests(
    crawl_plan: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build one request for each index page of a planned crawl."""
    pages = crawl_plan.filter("max_pages > 0").selectExpr(
        "*", "explode(sequence(1, max_pages)) AS page_no"
    )
    url = build_index_url("pref", "page_no", site)
    return pages.selectExpr("crawl_id", "page_no", f"{url} AS url", "planned_at")


def classify_pages(snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add the ``fetched`` flag and ``page_no``, which is null for non-index pages."""
    return with_columns(
        snapshots, page_no=parse_index_page_no("url", site), fetched=IS_FETCHED
    )


def filter_index_pages(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the snapshots of index pages, with ``page_no`` and ``fetched``."""
    # Unlike the exact URL match, these two predicates are pushed down to the scan.
    candidates = _filter_by_page_kind(snapshots, "index").filter(
        f"contains(url, {quote(site.index_path)})"
    )
    return classify_pages(candidates, site).filter("page_no IS NOT NULL")


def mark_index_pages(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Like ``classify_pages``, but set ``page_no`` only on rows ``filter_index_pages`` returns."""
    is_candidate = f"contains(url, {quote(site.index_path)})"
    if PAGE_KIND in snapshots.columns:
        is_candidate += f" AND {PAGE_KIND} = 'index'"
    page_no = f"if({is_candidate}, page_no, NULL)"
    return with_columns(classify_pages(snapshots, site), page_no=page_no).drop(
        PAGE_KIND
    )


def filter_ad_pages(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the snapshots of all non-index pages."""
    return _filter_by_page_kind(snapshots, "ad").filter(
        f"{parse_index_page_no('url', site)} IS NULL"
    )


def with_page_kind(snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add ``page_kind``: ``index`` or ``ad``."""
    kind = f"if({parse_index_page_no('url', site)} IS NULL, 'ad', 'index')"
    return with_columns(snapshots, **{PAGE_KIND: kind})


def deduplicate_fetches(rows: DataFrame) -> DataFrame:
    """Keep one row per fetch. Apply after extraction to avoid shuffling page bodies."""
    return rows.dropDuplicates(list(SNAPSHOT_KEY))


def best_snapshot(
    snapshots: DataFrame, keys: Sequence[str], crawl: str = "crawl_id"
) -> DataFrame:
    """Return the earliest ``fetched`` snapshot per key, falling back to the earliest failure."""
    return first_per_key(snapshots, keys, ["fetched DESC", "fetched_at", crawl, "url"])


def _filter_by_page_kind(snapshots: DataFrame, kind: str) -> DataFrame:
    """Prune the other kind's partition if the snapshots are partitioned by page kind."""
    is_partitioned = PAGE_KIND in snapshots.columns
    return (
        snapshots.filter(f"{PAGE_KIND} = '{kind}'").drop(PAGE_KIND)
        if is_partitioned
        else snapshots
    )
