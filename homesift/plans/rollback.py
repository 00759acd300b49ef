"""Roll back multiple runs at once, for faults that are detected several runs later.

The backup only covers the last run. However, store folders are immutable, so the tables of any
earlier commit remain available until a retention policy removes the unreferenced folders.
"""

from homesift.plans.healing import find_faults
from homesift.plans.maintenance import back_up_listings, roll_back_progress
from homesift.sources.listing_store import (
    AD_KEYS,
    FINISHED_RUNS_KEY,
    LEDGER,
    LISTINGS,
    OPEN_CRAWL_TABLES,
    RECOVERED_FROM_KEY,
    REJECTS,
    RUNS,
)
from homesift.sources.store import Store

_ROLLBACK_TABLES = (LISTINGS, AD_KEYS, LEDGER, REJECTS, RUNS, *OPEN_CRAWL_TABLES)


def roll_back_runs(store: Store, first_run_id: int) -> list[int]:
    """Roll back a run, the runs in the same commit and all later runs. Return their IDs.

    As after a restore, their days and stream batches are then reprocessed, along with any batches
    merged since. Other jobs' tables are unaffected. Only the folders being restored are read, and
    if one of them is missing or corrupt, the store is left unchanged.
    """
    target_store = _get_store_before_run(store, first_run_id)
    tables = list(filter(store.has, _ROLLBACK_TABLES))
    restored_folders = {
        path
        for table in tables
        for path in {*target_store.folders(table)} - {*store.folders(table)}
    }
    if faults := find_faults(target_store, restored_folders):
        _, folder, kind = faults[0]
        raise OSError(
            f"The store can't go back to before run {first_run_id}: {folder} is {kind}."
        )

    rolled_back_ids = set(store.notes[FINISHED_RUNS_KEY]) - set(
        target_store.notes.get(FINISHED_RUNS_KEY, ())
    )
    for table in tables:
        store.revert(table, target_store)
    roll_back_progress(store, target_store.notes)
    # Refresh the backup, or a later restore would bring back rolled-back listings without their
    # ledger entries.
    back_up_listings(store)
    store.commit()
    return sorted(rolled_back_ids)


def _get_store_before_run(store: Store, run_id: int) -> Store:
    if run_id not in store.notes.get(FINISHED_RUNS_KEY, ()):
        raise ValueError(f"{store.path} has not done run {run_id}.")
    target_store = store
    while run_id in target_store.notes.get(FINISHED_RUNS_KEY, ()):
        target_store = Store(store.spark, store.path, version=target_store.version - 1)
    if not target_store.version and RECOVERED_FROM_KEY in store.notes:
        raise ValueError(
            f"Run {run_id} was done before {store.path} was made from a mirror."
        )
    return target_store
