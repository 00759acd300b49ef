"""Crawl health, inventory churn and ad lifetime metrics."""

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.operators.discovery import CrawlCoverage, compute_coverage
from homesift.operators.extraction import explode_card_links
from homesift.operators.pages import IS_FETCHED
from homesift.operators.sequences import prepare_ordered_rows
from homesift.operators.skew import lookup_join, materialize_with_stats, saved
from homesift.schemas import SNAPSHOT_KEY
from homesift.site_profile import DEFAULT_SITE, SiteProfile

# Only a crawl that reached the last results page can confirm that an ad is absent.
_IS_COMPLETE = "stop_reason = 'end_of_list'"


def compute_crawl_health(
    snapshots: DataFrame, crawl_plan: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the stop reason and page, URL, fetch and failure counts per planned or stored crawl."""
    coverage = compute_coverage(snapshots, site)
    urls_by_crawl = explode_card_links(coverage.pages, site).groupBy("crawl_id")
    fetches = snapshots.selectExpr(*SNAPSHOT_KEY, f"{IS_FETCHED} AS fetched").distinct()
    fetches = fetches.groupBy("crawl_id").agg(
        *exprs("count(*) AS n_fetches", "count_if(NOT fetched) AS n_failed")
    )
    crawls = (
        fetches.join(coverage.stops, "crawl_id", "left")
        .join(
            urls_by_crawl.agg(*exprs("count(DISTINCT url) AS n_urls")),
            "crawl_id",
            "left",
        )
        .join(crawl_plan.select("crawl_id", "pref"), "crawl_id", "full")
    )
    return crawls.selectExpr(
        "crawl_id",
        "pref",
        "if(n_fetches IS NULL, 'not_run', coalesce(stop_reason, 'page_missing')) AS stop_reason",
        *(
            f"coalesce({col}, 0L) AS {col}"
            for col in ("n_pages", "n_urls", "n_fetches", "n_failed")
        ),
    )


def compute_inventory_churn(
    snapshots: DataFrame, crawl_plan: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Count the ads added, removed and relisted in each complete crawl since the previous one.

    All metrics follow from three counts per crawl: total ads, ads also in the previous crawl, and
    ads seen for the first time.
    """
    coverage = compute_coverage(snapshots, site)
    complete_crawls = _get_planned_crawls(coverage, crawl_plan).filter(_IS_COMPLETE)
    ordered = prepare_ordered_rows(
        complete_crawls, ["pref"], ["planned_at", "crawl_id"]
    )
    crawls = materialize_with_stats(
        ordered.with_running_count("turn").rows.select("crawl_id", "pref", "turn")
    )
    listed_ads = lookup_join(
        explode_card_links(coverage.pages, site), crawls, ["crawl_id"]
    )

    # Emit each ad or crawl twice: as current at its sequence number (turn), as previous at the next.
    current_and_next = "stack(2, turn, true, turn + 1, false) AS (turn, is_own)"
    ads = (
        listed_ads.selectExpr("pref", "url", current_and_next)
        .groupBy("pref", "turn", "url")
        .agg(
            *exprs("bool_or(is_own) AS is_listed", "bool_or(NOT is_own) AS was_listed")
        )
    )
    first_seen = listed_ads.groupBy("pref", "url").agg(
        *exprs("min(turn) AS turn", "true AS is_debut")
    )
    combined = ads.unionByName(first_seen, allowMissingColumns=True).unionByName(
        crawls.rows.selectExpr("pref", "crawl_id", current_and_next),
        allowMissingColumns=True,
    )
    churn = combined.groupBy("pref", "turn").agg(
        *exprs(
            "max(crawl_id) FILTER (WHERE is_own) AS crawl_id",
            "max(crawl_id) FILTER (WHERE NOT is_own) AS prev_crawl_id",
            "count_if(is_listed) AS n_listed",
            "count_if(NOT was_listed) AS n_added",
            "count_if(NOT is_listed) AS n_removed",
            "count_if(NOT was_listed) - count_if(is_debut) AS n_returned",
        )
    )
    return churn.filter("crawl_id IS NOT NULL").select(
        "crawl_id",
        "pref",
        "prev_crawl_id",
        "n_listed",
        "n_added",
        "n_removed",
        "n_returned",
    )


def ad_lifetimes(
    snapshots: DataFrame, crawl_plan: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return when each URL was first seen, last seen and confirmed gone by a complete crawl, per region."""
    coverage = compute_coverage(snapshots, site)
    crawls = _get_planned_crawls(coverage, crawl_plan)
    crawl_times = crawls.groupBy("pref", "planned_at").agg(
        *exprs(f"max(planned_at) FILTER (WHERE {_IS_COMPLETE}) AS complete_at")
    )
    latest_first = prepare_ordered_rows(
        crawl_times, ["pref"], ["TIMESTAMP_NTZ '1970-01-01' - planned_at"]
    )
    next_checks = latest_first.with_previous("next_check", "complete_at").rows
    schedule = lookup_join(crawls, next_checks, ["pref", "planned_at"])
    schedule = schedule.select("crawl_id", "pref", "planned_at", "next_check")

    listed_ads = (
        explode_card_links(coverage.pages, site).select("crawl_id", "url").distinct()
    )
    lifetimes = (
        lookup_join(listed_ads, schedule, ["crawl_id"])
        .groupBy("pref", "url")
        .agg(
            *exprs(
                "min(planned_at) AS first_seen",
                "max(planned_at) AS last_seen",
                "count(*) AS n_crawls",
                "max_by(next_check, planned_at) AS gone_at",
            )
        )
    )
    days_listed = "datediff(date(coalesce(gone_at, last_seen)), date(first_seen))"
    return with_columns(lifetimes, days_listed=days_listed)


def compute_survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Compute each region's Kaplan-Meier survival curve from the output of ``ad_lifetimes``.

    Rows are pre-aggregated by region and duration, so window size is independent of the ad count.
    """
    duration_counts = lifetimes.groupBy("pref", "days_listed").agg(
        *exprs("count(gone_at) AS n_gone", "count_if(gone_at IS NULL) AS n_open")
    )
    window_spec = "PARTITION BY pref ORDER BY days_listed"
    at_risk = with_columns(
        duration_counts, n_at_risk=f"sum(n_gone + n_open) OVER ({window_spec} DESC)"
    )
    # The logarithm is undefined when there are no survivors, which can only happen in the last row.
    cumulative_product = (
        f"exp(sum(ln((n_at_risk - n_gone) / n_at_risk)) OVER ({window_spec}))"
    )
    return at_risk.selectExpr(
        "pref",
        "days_listed",
        "n_at_risk",
        "n_gone",
        "n_open",
        f"if(n_gone = n_at_risk, 0D, {cumulative_product}) AS still_listed",
    )


def _get_planned_crawls(coverage: CrawlCoverage, crawl_plan: DataFrame) -> DataFrame:
    crawls = crawl_plan.join(coverage.stops, "crawl_id")
    return saved(crawls.select("crawl_id", "pref", "planned_at", "stop_reason"))
