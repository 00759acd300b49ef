"""Tests for rolling back and reprocessing multiple runs. All data corruption is simulated."""

from pathlib import Path

import pytest

from homesift.cli import main
from homesift.plans.ingest import ingest_by_day, record_attempts
from homesift.plans.maintenance import compact, restore_listings
from homesift.plans.mirroring import mirror_store, recover_store
from homesift.plans.rollback import roll_back_runs
from homesift.site_profile import SiteRules
from homesift.sources.listing_store import LEDGER, LISTINGS, REJECTS, RUNS
from homesift.sources.store import Store
from tests.damage import CORRUPTION_MODES
from tests.helpers import collect_sorted_column
from tests.test_ingest import (
    EXPECTED_RUN_COUNTS,
    FIRST_CRAWL,
    SECOND_CRAWL,
    THIRD_CRAWL,
    make_crawls_df,
    get_run_counts,
)
from tests.test_open_crawls import NUMBERS, collect_table_contents


def commit_run_attempts(store: Store, *run_ids: int) -> None:
    """Record the given runs in a single commit, with one ledger entry per run."""
    entries_df = store.spark.range(run_ids[0], run_ids[-1] + 1)
    columns = ("string(id) AS url", "id AS run_id", "string(NULL) AS reject_reason")
    record_attempts(store, entries_df.selectExpr(*columns), run_ids)
    store.commit()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with four runs, where runs 2 and 3 share a commit."""
    store = Store(spark, f"{tmp_path}/store")
    for run_ids in ([1], [2, 3], [4]):
        commit_run_attempts(store, *run_ids)
    return store


def test_misconfigured_runs_can_be_rolled_back_after_compaction_and_reprocessed(
    spark, tmp_path
):
    path = str(tmp_path)
    wrong_rules = SiteRules.from_dict({"labels": {"code": ["No such label"]}})

    def collect_store_state() -> list:
        return collect_table_contents(
            *map(Store(spark, path).read, (LISTINGS, LEDGER, REJECTS, RUNS))
        )

    ingest_by_day(make_crawls_df(spark, FIRST_CRAWL), path)
    state_before = collect_store_state()
    for crawl in (SECOND_CRAWL, THIRD_CRAWL):
        store = ingest_by_day(make_crawls_df(spark, crawl), path, wrong_rules)
    assert get_run_counts(store) != EXPECTED_RUN_COUNTS
    compact(store)

    main(["withdraw", path, "2"])
    assert collect_store_state() == state_before
    restore_listings(Store(spark, path))
    assert collect_store_state() == state_before
    snapshots_df = make_crawls_df(spark, FIRST_CRAWL, SECOND_CRAWL, THIRD_CRAWL)
    assert get_run_counts(ingest_by_day(snapshots_df, path)) == EXPECTED_RUN_COUNTS


def test_rollback_reverts_all_runs_in_commit_and_preserves_other_tables(store):
    store.add(NUMBERS, store.spark.range(1))
    store.commit()
    assert roll_back_runs(store, 3) == [2, 3, 4]
    commit_run_attempts(store, 2)
    assert roll_back_runs(store, 2) == [2]

    reopened_store = Store(store.spark, store.path)
    assert collect_sorted_column(reopened_store.read(LEDGER), "run_id") == [1]
    assert collect_sorted_column(reopened_store.read(NUMBERS), "id") == [0]
    assert (
        roll_back_runs(reopened_store, 1) == [1]
        and reopened_store.read(LEDGER).isEmpty()
    )


@pytest.mark.parametrize("damage", ["folder lost", "file doubled"])
def test_rollback_to_corrupt_folder_fails_without_modifying_store(store, damage):
    oldest_folder = Path(store.locate(store.folders(LEDGER)[0]))
    compact(store)
    CORRUPTION_MODES[damage](oldest_folder)
    with pytest.raises(OSError, match=f"before run 2: .*{oldest_folder.name}"):
        roll_back_runs(store, 2)
    assert collect_sorted_column(
        Store(store.spark, store.path).read(LEDGER), "run_id"
    ) == [1, 2, 3, 4]


def test_rollback_rejects_runs_not_committed_by_this_store(store, tmp_path):
    mirror_store(store, f"{tmp_path}/mirror")
    recovered_store = recover_store(
        store.spark, f"{tmp_path}/mirror", f"{tmp_path}/new"
    )
    with pytest.raises(ValueError, match="has not done run 5"):
        roll_back_runs(recovered_store, 5)
    with pytest.raises(ValueError, match="made from a mirror"):
        roll_back_runs(recovered_store, 4)
    commit_run_attempts(recovered_store, 5)
    assert roll_back_runs(recovered_store, 5) == [5]
    assert collect_sorted_column(recovered_store.read(LEDGER), "run_id") == [1, 2, 3, 4]
