"""Drills that verify crash recovery, restore and compaction against real storage."""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.sql import exprs, quote, with_columns
from homesift.operators.ledger import get_seen_urls
from homesift.plans.ingest import ingest
from homesift.plans.maintenance import (
    back_up_listings,
    compact,
    count_data_files,
    restore_listings,
)
from homesift.plans.rollback import roll_back_runs
from homesift.site_profile import DEFAULT_RULES, SiteRules
from homesift.sources.listing_store import (
    FINISHED_DAYS_KEY,
    LEDGER,
    LISTINGS,
    REJECTS,
    RUNS,
    read_full_ledger,
)
from homesift.sources.store import Store, Table
from homesift.streaming.crawls import ingest_crawls
from homesift.streaming.replay import run_deliveries, split_last_days


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during a drill."""


def run_recovery_drill(
    snapshots: DataFrame, store_path: str, run_id: int, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Crash a run between its listings and ledger writes, retry it, then run it again.

    Returns the counts visible to a reader of the store in each ``phase``.
    """

    def crash_after_listings(table_name: str) -> None:
        if table_name == LISTINGS.name:
            raise _SimulatedCrash

    def get_counts(phase: str) -> DataFrame:
        return _get_phase_counts(
            Store(snapshots.sparkSession, store_path), phase, "n_inserted", "inserted"
        )

    phase_counts = [get_counts("before")]
    with suppress(_SimulatedCrash):
        ingest(snapshots, store_path, run_id, rules, crash_after_listings)
    phase_counts.append(get_counts("stopped"))
    for phase in ("resumed", "repeated"):
        ingest(snapshots, store_path, run_id, rules)
        phase_counts.append(get_counts(phase))
    return reduce(DataFrame.unionByName, phase_counts)


def run_restore_drill(
    snapshots: DataFrame, store_path: str, run_id: int, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Execute a run, restore its pre-run backup twice, then repeat the run.

    Returns the counts visible to a reader of the store in each ``phase``.
    """
    spark = snapshots.sparkSession

    def get_counts(phase: str) -> DataFrame:
        return _get_phase_counts(Store(spark, store_path), phase, "n_runs", "1L")

    phase_counts = [get_counts("before")]
    ingest(snapshots, store_path, run_id, rules)
    phase_counts.append(get_counts("ingested"))
    for phase in ("restored", "restored_again"):
        restore_listings(Store(spark, store_path))
        phase_counts.append(get_counts(phase))
    ingest(snapshots, store_path, run_id, rules)
    return reduce(DataFrame.unionByName, [*phase_counts, get_counts("reingested")])


def run_rewind_drill(
    snapshots: DataFrame, store_path: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Stream the crawls, restore the backup to undo the last day's batch, and restart the stream.

    Returns the counts visible to a reader of the store in each ``phase``.
    """
    spark = snapshots.sparkSession
    get_counts = partial(_get_stream_phase_counts, spark, store_path)
    writer = run_deliveries(
        split_last_days(snapshots), partial(ingest_crawls, rules=rules), store_path
    )
    phase_counts = [get_counts("streamed")]
    store = Store(spark, store_path)
    if not store.has(RUNS):
        back_up_listings(store)
    restore_listings(store)
    phase_counts.append(get_counts("restored"))
    writer.start().awaitTermination()
    return reduce(DataFrame.unionByName, [*phase_counts, get_counts("resumed")])


def run_rollback_drill(
    snapshots: DataFrame, store_path: str, n_days: int, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Stream the crawls, roll back the last ``n_days`` of batches at once, and restart the stream.

    Returns the counts visible to a reader of the store in each ``phase``.
    """
    spark = snapshots.sparkSession
    job = partial(ingest_crawls, rules=rules)
    get_counts = partial(_get_stream_phase_counts, spark, store_path)
    writer = run_deliveries(split_last_days(snapshots, n_days), job, store_path)
    phase_counts = [get_counts("streamed")]
    store = Store(spark, store_path)
    if days := store.notes.get(FINISHED_DAYS_KEY):
        recent_runs = store.read(RUNS).filter(
            f"datediff({quote(max(days))}, run_day) < {n_days}"
        )
        roll_back_runs(store, recent_runs.selectExpr("min(run_id)").first()[0])
    phase_counts.append(get_counts("withdrawn"))
    writer.start().awaitTermination()
    return reduce(DataFrame.unionByName, [*phase_counts, get_counts("resumed")])


def run_compaction_drill(store: Store, tables: Mapping[str, Table]) -> DataFrame:
    """Compact a store and report each given table's file counts and per-run row and URL counts."""
    files_before = {
        name: count_data_files(store, table) for name, table in tables.items()
    }
    compact(store)
    reader = Store(store.spark, store.path)
    reports = (
        reader.read(table)
        .groupBy(*exprs(f"{quote(name)} AS store_table", "run_id"))
        .agg(*exprs("count(*) AS n_rows", "count(DISTINCT url) AS n_urls"))
        .selectExpr(
            "*",
            f"{files_before[name]}L AS files_before",
            f"{count_data_files(reader, table)}L AS files_after",
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, reports)


def _get_phase_counts(
    store: Store, phase: str, run_metric_name: str, run_metric_expr: str
) -> DataFrame:
    metrics = {
        "n_listings": (store.read(LISTINGS), "1L"),
        "n_seen_urls": (get_seen_urls(read_full_ledger(store)), "1L"),
        "n_attempts": (store.read(LEDGER), "1L"),
        "n_rejects": (store.read(REJECTS), "1L"),
        run_metric_name: (store.read(RUNS), run_metric_expr),
    }
    return _totals(phase, metrics)


def _get_stream_phase_counts(
    spark: SparkSession, store_path: str, phase: str
) -> DataFrame:
    store = Store(spark, store_path)
    metrics = {
        "n_added": (store.read(LISTINGS).filter("crawl_id IS NOT NULL"), "1L"),
        "n_attempts": (store.read(LEDGER), "1L"),
        "n_rejects": (store.read(REJECTS), "1L"),
    }
    last_day = max(map(quote, store.notes.get(FINISHED_DAYS_KEY, ())), default="NULL")
    return with_columns(_totals(phase, metrics), last_day=f"date({last_day})")


def _totals(phase: str, metrics: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Sum each metric as of this call. Data files are immutable, so lazy evaluation is safe."""
    metric_dfs = [
        df.selectExpr(f"'{name}' AS name", f"{value_expr} AS amount")
        for name, (df, value_expr) in metrics.items()
    ]
    sum_exprs = [
        f"coalesce(sum(amount) FILTER (WHERE name = '{n}'), 0) AS {n}" for n in metrics
    ]
    return reduce(DataFrame.union, metric_dfs).agg(
        *exprs(f"{quote(phase)} AS phase", *sum_exprs)
    )
