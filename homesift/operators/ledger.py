"""Deduplicate the ledger of attempted URLs and reconcile it with the listings."""

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.functions.text import strip
from homesift.operators.cleaning import clean_offers, validate
from homesift.operators.extraction import parse_ads
from homesift.operators.merging import with_ad_key
from homesift.operators.pages import IS_FETCHED, filter_ad_pages
from homesift.operators.skew import (
    HistorySource,
    first_per_key,
    get_distinct_candidate_keys,
    lookup_join,
    materialize_with_stats,
    anti_join_history,
)
from homesift.site_profile import DEFAULT_RULES, SiteRules


def clean_lines(ledger: DataFrame) -> DataFrame:
    """Strip whitespace from each ``url`` and drop the rows where it is then empty."""
    return with_columns(ledger, url=strip("url")).filter("url != ''")


def get_seen_urls(ledger: DataFrame) -> DataFrame:
    """Return the distinct ledger URLs, each with its row count as ``n_lines``."""
    return clean_lines(ledger).groupBy("url").agg(*exprs("count(*) AS n_lines"))


def build_ledger_entries(attempts: DataFrame) -> DataFrame:
    """Build one entry per validated page. Failures are recorded too, so they are not retried."""
    return attempts.selectExpr(
        "url", "coalesce(reject_reason, 'accepted') AS outcome", "run_id"
    )


def find_unattempted_urls(records: DataFrame, seen_urls: HistorySource) -> DataFrame:
    """Return the feed URLs that are not in ``seen_urls``, i.e. ads that the crawls missed."""
    time_range_exprs = ("min(fetched_at) AS first_seen", "max(fetched_at) AS last_seen")
    urls = records.filter("url IS NOT NULL").groupBy("url")
    urls = urls.agg(*exprs("count(*) AS n_records", *time_range_exprs))
    return anti_join_history(
        materialize_with_stats(urls, broadcast_columns=["url"]), seen_urls, ["url"]
    )


def disagreements(ledger: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the URLs that are inconsistent between ledger and listings, each with its ``issue``.

    Both tables are counted in one aggregation, which needs one shuffle and no join.
    """
    ledger_urls = clean_lines(ledger).selectExpr(
        "url", "run_id", "outcome", "false AS is_listing"
    )
    listing_urls = listings.filter("url IS NOT NULL").selectExpr(
        "url", "run_id", "true AS is_listing"
    )
    grouped_by_url = ledger_urls.unionByName(
        listing_urls, allowMissingColumns=True
    ).groupBy("url")
    counts = grouped_by_url.agg(
        *exprs(
            "count_if(is_listing) AS n_listings",
            "count_if(NOT is_listing) AS n_ledger_rows",
            "bool_or(outcome = 'accepted') AS ever_accepted",
            "max(run_id) AS last_run_id",
        )
    )
    issue_expr = """CASE
        WHEN n_ledger_rows = 0 THEN 'not_in_ledger'
        WHEN n_listings = 0 AND ever_accepted THEN 'no_listing'
        WHEN n_listings > 0 AND NOT ever_accepted THEN 'marked_rejected' END AS issue"""
    issues = counts.selectExpr(
        "url", issue_expr, "n_listings", "n_ledger_rows", "last_run_id"
    )
    return issues.filter("issue IS NOT NULL")


def find_rejected_only_urls(ledger: DataFrame) -> DataFrame:
    """Return the URLs that were rejected and never accepted, with their latest reject reason."""
    return (
        clean_lines(ledger.filter("outcome IS NOT NULL"))
        .groupBy("url")
        .agg(
            *exprs(
                "bool_or(outcome = 'accepted') AS ever_accepted",
                "min_by(outcome, struct(~run_id, outcome)) AS old_outcome",
            )
        )
        .filter("NOT ever_accepted")
        .drop("ever_accepted")
    )


def find_recoverable_ads(
    snapshots: DataFrame,
    ledger: DataFrame,
    listings: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the earliest valid page of each rejected-only URL, and whether its ad ``is_new``."""
    fetched_pages = filter_ad_pages(snapshots, rules.site).filter(IS_FETCHED)
    pages = lookup_join(fetched_pages, find_rejected_only_urls(ledger), ["url"])
    ads = clean_offers(
        validate(parse_ads(pages, rules.labels, rules.site)), rules.vocabulary
    )
    columns = (
        "url",
        "old_outcome",
        "fetched_at",
        "code",
        "transaction",
        "price",
        "area",
    )
    earliest_ads = first_per_key(ads, ["url"], ["fetched_at", "crawl_id"]).select(
        *columns
    )
    recoverable_ads = materialize_with_stats(with_ad_key(earliest_ads))
    stored_keys = get_distinct_candidate_keys(
        with_ad_key(listings), recoverable_ads, ["ad_key"]
    )
    joined_df = recoverable_ads.rows.join(
        stored_keys.selectExpr("ad_key", "true AS is_stored"), "ad_key", "left"
    )
    return joined_df.selectExpr(*columns, "is_stored IS NULL AS is_new")
