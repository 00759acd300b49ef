"""Ingest stored crawls into a store of listings, rejects, attempted URLs and run counts.

    index pages -> links -> anti-join ledger -> ad pages -> raw records -> listings
    -> anti-join history

Any number of runs can be processed in a single pass over the snapshots. Only two rules link runs:
the first attempt at a URL is final, and only the first ad with a given code is kept. Both reduce to
selecting the first row per key, so backfilling a year of crawls takes one job instead of hundreds.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from homesift.functions.dates import format_minute_timestamp
from homesift.functions.sql import collection_literal, exprs, quote_all, with_columns
from homesift.operators.cleaning import clean_offers, filter_rejected, validate
from homesift.operators.discovery import (
    LINK_ORDER,
    DatedCrawls,
    attach_pages,
    extract_covered_links,
    get_dated_crawls,
    find_new_links,
    find_new_links_by_run,
    get_dated_crawls_and_keys,
)
from homesift.operators.extraction import parse_ads
from homesift.operators.ledger import build_ledger_entries
from homesift.operators.merging import materialize_ads
from homesift.operators.skew import (
    HistorySource,
    MaterializedFrame,
    lookup_join,
    materialize_with_stats,
)
from homesift.plans.maintenance import back_up_before_run, compact_recent
from homesift.plans.merge import append_new_ads, deduplicate_stored_listings
from homesift.session import run_concurrently
from homesift.site_profile import DEFAULT_RULES, SiteProfile, SiteRules
from homesift.sources.listing_store import (
    FINISHED_DAYS_KEY,
    FINISHED_RUNS_KEY,
    MAX_INHERITED_RUN_ID_KEY,
    INHERITED_LEDGER,
    LEDGER,
    LISTINGS,
    REJECTS,
    RUNS,
    update_ad_keys,
    ensure_inherited_urls,
    read_attempted_urls,
)
from homesift.sources.store import Store

_log = logging.getLogger(__name__)

# Called with a table's name once a run has written its rows for that table.
ProgressCallback = Callable[[str], None]


class DiscoveredRuns(NamedTuple):
    """Discovery results for a set of runs, before any ad page is read. Every row has a run id."""

    run_ids: list[int]
    # Runs are dated by their earliest ``started_at``, not the clock, so replays are deterministic.
    starts: DataFrame
    # The new links for each run, and the subset that may have a matching page.
    links: DataFrame
    work: MaterializedFrame
    # For daily runs: the crawl days they complete, and the crawl-to-run mapping.
    days: Sequence[str] = ()
    run_of_crawl: MaterializedFrame | None = None


def _log_progress(table: str) -> None:
    _log.info("Wrote %s", table)


def ingest(
    snapshots: DataFrame,
    store_path: str,
    run_id: int,
    rules: SiteRules = DEFAULT_RULES,
    progress: ProgressCallback = _log_progress,
) -> Store:
    """Ingest all ``snapshots`` as a single run, backing up the listings before changing them.

    Idempotent: an interrupted run can be retried, and repeating a finished run is a no-op.
    """
    store = Store(snapshots.sparkSession, store_path)
    if run_id in store.notes.get(FINISHED_RUNS_KEY, ()):
        return store
    new_links = work_list(store, snapshots, run_id, rules.site)
    start_times = snapshots.selectExpr(
        f"{run_id}L AS run_id", "fetched_at AS started_at"
    )
    execute_runs(
        store,
        DiscoveredRuns([run_id], start_times, new_links.rows, new_links),
        snapshots,
        rules,
        progress,
    )
    compact_recent(store)
    store.commit()
    return store


def ingest_by_day(
    snapshots: DataFrame, store_path: str, rules: SiteRules = DEFAULT_RULES
) -> Store:
    """Ingest each unprocessed crawl day as a separate run, in chronological order."""
    store = Store(snapshots.sparkSession, store_path)
    if finished_days := store.notes.get(FINISHED_DAYS_KEY):
        snapshots = _exclude_crawl_days(snapshots, finished_days)
    if add_daily_runs(store, snapshots, rules):
        compact_recent(store)
        store.commit()
    return store


def add_daily_runs(
    store: Store,
    snapshots: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    streamed: bool = False,
) -> int:
    """Write one run per crawl day in ``snapshots`` without committing, and return the run count.

    Late-arriving crawls for a finished day get an additional run, so their ads are not lost.

    Spark does not prune columns for a ``streamed`` batch, so its keys are materialized along with
    its links. The batch is then scanned only once more, for the ad pages.
    """
    if streamed:
        crawls, fetches = get_dated_crawls_and_keys(snapshots, rules.site)
    else:
        crawls = get_dated_crawls(snapshots, rules.site)
        fetches = snapshots
    if crawls.days:
        runs = plan_daily_runs(
            store, crawls, fetches, partial(read_attempted_urls, store)
        )
        execute_runs(store, runs, snapshots, rules)
    return len(crawls.days)


def plan_daily_runs(
    store: Store, crawls: DatedCrawls, snapshots: DataFrame, seen_urls: HistorySource
) -> DiscoveredRuns:
    """Plan one run per crawl day, assigning each URL to the first run with its link and page."""
    run_id_by_day = {
        day: run_id for run_id, day in enumerate(crawls.days, next_run_id(store))
    }
    run_id_expr = f"try_element_at({collection_literal(run_id_by_day, 'map<string,bigint>')}, string(date(started_at)))"
    start_times = with_columns(crawls.starts.rows, run_id=run_id_expr)
    crawl_to_run = crawls.starts._replace(rows=start_times.drop("started_at"))
    pages = lookup_join(snapshots, crawl_to_run, ["crawl_id"])

    links = materialize_with_stats(
        find_new_links_by_run(
            with_columns(crawls.links, run_id=run_id_expr), pages, seen_urls
        )
    )
    matched_links = links._replace(rows=links.rows.filter("has_page").drop("has_page"))
    return DiscoveredRuns(
        list(run_id_by_day.values()),
        start_times,
        links.rows,
        matched_links,
        crawls.days,
        crawl_to_run,
    )


def execute_runs(
    store: Store,
    runs: DiscoveredRuns,
    snapshots: DataFrame,
    rules: SiteRules,
    progress: ProgressCallback = _log_progress,
) -> None:
    """Back up the store, process the runs' ad pages, and write all tables without committing."""

    def parse_pages() -> MaterializedFrame:
        if runs.run_of_crawl is None:
            return materialize_ads(
                parse_and_validate_pages(runs.work, snapshots, rules)
            )
        pages = lookup_join(snapshots, runs.run_of_crawl, ["crawl_id"])
        return materialize_ads(
            parse_and_validate_pages(runs.work, pages, rules, ["run_id"])
        )

    def prepare_store() -> None:
        back_up_before_run(store)
        run_concurrently(
            store.spark,
            partial(deduplicate_stored_listings, store),
            partial(ensure_inherited_urls, store),
        )

    attempts, _ = run_concurrently(store.spark, parse_pages, prepare_store)
    ads = attempts._replace(rows=clean_offers(attempts.rows, rules.vocabulary))
    inserted, _ = run_concurrently(
        store.spark,
        lambda: append_new_ads(store, ads, ["run_id", *LINK_ORDER]),
        lambda: store.add(REJECTS, filter_rejected(attempts.rows)),
    )
    progress(LISTINGS.name)
    progress(REJECTS.name)
    run_concurrently(
        store.spark,
        lambda: update_ad_keys(store),
        lambda: record_attempts(store, attempts.rows, runs.run_ids, attempts.n_rows),
        lambda: store.add(RUNS, _aggregate_run_counts(runs, attempts.rows, inserted)),
    )
    store.notes[FINISHED_DAYS_KEY] = sorted(
        {*store.notes.get(FINISHED_DAYS_KEY, ()), *runs.days}
    )
    progress(LEDGER.name)
    progress(RUNS.name)


def next_run_id(store: Store) -> int:
    """Return the highest run id in the store plus one."""
    if MAX_INHERITED_RUN_ID_KEY not in store.notes:
        listings, ledger = (
            store.read(t).select("run_id") for t in (LISTINGS, INHERITED_LEDGER)
        )
        max_run_id = (
            listings.union(ledger).selectExpr("coalesce(max(run_id), 0)").first()[0]
        )
        store.notes[MAX_INHERITED_RUN_ID_KEY] = max_run_id
    return (
        max(
            [
                store.notes[MAX_INHERITED_RUN_ID_KEY],
                *store.notes.get(FINISHED_RUNS_KEY, ()),
            ]
        )
        + 1
    )


def work_list(
    store: Store, snapshots: DataFrame, run_id: int, site: SiteProfile
) -> MaterializedFrame:
    """Return the links for a run to process, excluding those already in the store's ledger."""
    links = find_new_links(
        extract_covered_links(snapshots, site), partial(read_attempted_urls, store)
    )
    return materialize_with_stats(with_columns(links, run_id=f"{run_id}L"))


def parse_and_validate_pages(
    links: MaterializedFrame,
    snapshots: DataFrame,
    rules: SiteRules,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate the page for each link. Links without a page stay pending."""
    pages = attach_pages(links, snapshots, scope, how="inner")
    return validate(parse_ads(pages, rules.labels, rules.site))


def record_attempts(
    store: Store,
    attempts: DataFrame,
    run_ids: Sequence[int],
    n_attempts: int | None = None,
) -> None:
    """Append the runs' attempts to the ledger, unless all of the runs are already recorded."""
    finished_run_ids = store.notes.setdefault(FINISHED_RUNS_KEY, [])
    if not set(run_ids) <= set(finished_run_ids):
        store.add(LEDGER, build_ledger_entries(attempts), n_attempts)
        finished_run_ids.extend(run_ids)


def _exclude_crawl_days(snapshots: DataFrame, days: Sequence[str]) -> DataFrame:
    crawls = snapshots.groupBy("crawl_id").agg(
        *exprs("string(date(min(fetched_at))) AS day")
    )
    remaining_crawls = crawls.filter(f"day NOT IN ({quote_all(days)})").select(
        "crawl_id"
    )
    return lookup_join(
        snapshots,
        materialize_with_stats(remaining_crawls, span_of="crawl_id"),
        ["crawl_id"],
        "left_semi",
    )


def _aggregate_run_counts(
    runs: DiscoveredRuns, attempts: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return one row of counts per run, including runs with no snapshots."""
    run_id_expr = (
        f"explode({collection_literal(runs.run_ids, 'array<bigint>')}) AS run_id"
    )
    outcome_expr = "if(reject_reason IS NULL, 'accepted', 'rejected') AS outcome"
    event_dfs = [
        inserted.sparkSession.range(0, 1, 1, 1).selectExpr(run_id_expr),
        runs.starts.select("run_id", "started_at"),
        runs.links.selectExpr("run_id", "'new_urls' AS outcome"),
        attempts.selectExpr("run_id", outcome_expr),
        inserted.selectExpr("run_id", "'inserted' AS outcome"),
    ]
    outcomes = ("new_urls", "rejected", "accepted", "inserted")
    counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
        .groupBy("run_id")
        .agg(
            *exprs(
                "date(min(started_at)) AS run_day",
                f"{format_minute_timestamp('min(started_at)')} AS run_stamp",
                *(f"count_if(outcome = '{name}') AS {name}" for name in outcomes),
            )
        )
    )
    return with_columns(counts, pending="new_urls - rejected - accepted")
