"""Store maintenance: backup, restore and small-file compaction."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, takewhile
from typing import Any

from homesift.session import run_concurrently
from homesift.sources.backup import (
    SOURCE_FOLDERS_KEY,
    SOURCE_METADATA_KEY,
    DamagedFile,
    has_backup,
    open_verified_backup,
    write_backup,
)
from homesift.sources.files import HadoopFileSystem
from homesift.sources.listing_store import (
    AD_KEYS,
    FINISHED_DAYS_KEY,
    FINISHED_RUNS_KEY,
    MAX_INHERITED_RUN_ID_KEY,
    INGEST_JOB,
    LEDGER,
    LISTINGS,
    LISTINGS_DEDUPLICATED_KEY,
    MERGE_JOB,
    OPEN_CRAWL_TABLES,
    REJECTS,
    RUNS,
)
from homesift.sources.store import Store, Table, require_same_rows
from homesift.sources.stream_progress import roll_back_batches

# Number of backup bytes that each run re-reads to verify integrity.
SCRUB_BYTES = "spark.homesift.scrubBytes"
_DEFAULT_SCRUB_BYTES = 4 * 1024**3

_TARGET_FILE_BYTES = 128 * 1024 * 1024
_MIN_TASKS = 4
# Number of similarly sized folders that triggers a compaction into one.
_COMPACTION_FAN_IN = 4
_BACKUP_TABLES = (LISTINGS, *OPEN_CRAWL_TABLES)


def default_backup_path(store: Store) -> str:
    """Return the default location of the listings backup."""
    return f"{store.path}/backup"


def back_up_listings(store: Store, path: str | None = None) -> list[DamagedFile]:
    """Replace the backup, leaving it unchanged if the listings are missing or unreadable.

    Verifies every file reused from the previous backup and returns those that had to be replaced.
    """
    if not store.has(LISTINGS):
        return []
    return write_backup(store, _BACKUP_TABLES, path or default_backup_path(store))


def back_up_before_run(store: Store) -> None:
    """Take a backup so the next run can be rolled back on its own, even if it is the first.

    Verification re-reads at most ``SCRUB_BYTES``.
    """
    path = default_backup_path(store)
    if store.has(LISTINGS) or not has_backup(store.spark, path):
        scrub_bytes = int(store.spark.conf.get(SCRUB_BYTES, str(_DEFAULT_SCRUB_BYTES)))
        write_backup(store, _BACKUP_TABLES, path, scrub_bytes)


def restore_listings(store: Store, path: str | None = None) -> None:
    """Restore the listings from the backup and roll back every run since it was taken.

    The same commit removes those runs' ledger entries, rejects and counts. The runs, their days and
    their streaming batches are no longer marked as finished, so their ads are ingested again.
    """
    backup = open_verified_backup(store.spark, path or default_backup_path(store))
    for table in _BACKUP_TABLES:
        if backup.folders(table):
            store.replace(table, backup.read(table))
        elif store.has(table):
            store.set_folders(table, [])
    if store.has(AD_KEYS):
        store.set_folders(AD_KEYS, [])

    previous_metadata = backup.notes[SOURCE_METADATA_KEY]
    if rollback_run_ids := set(store.notes.get(FINISHED_RUNS_KEY, ())) - set(
        previous_metadata.get(FINISHED_RUNS_KEY, ())
    ):
        keep_condition = f"run_id NOT IN ({', '.join(map(str, rollback_run_ids))})"
        predates_backup = set(backup.notes.get(SOURCE_FOLDERS_KEY, ())).__contains__
        for table in filter(store.has, (LEDGER, REJECTS, RUNS)):
            start_index = len(list(takewhile(predates_backup, store.folders(table))))
            store.rewrite(table, start_index, lambda df: df.filter(keep_condition))
    roll_back_progress(store, previous_metadata)
    store.commit()


def roll_back_progress(store: Store, previous_metadata: Mapping[str, Any]) -> None:
    """Roll finished runs, days and batches back to ``previous_metadata``. The caller commits."""
    for key in (FINISHED_RUNS_KEY, FINISHED_DAYS_KEY):
        store.notes[key] = sorted(
            set(store.notes.get(key, ())) & set(previous_metadata.get(key, ()))
        )
    for job in (INGEST_JOB, MERGE_JOB):
        roll_back_batches(store, job, previous_metadata)
    store.notes[LISTINGS_DEDUPLICATED_KEY] = previous_metadata.get(
        LISTINGS_DEDUPLICATED_KEY, False
    )
    store.notes.pop(MAX_INHERITED_RUN_ID_KEY, None)


def compact(store: Store, *tables: Table) -> None:
    """Compact the given tables (default: all) into a few large files, dropping superseded rows.

    Readers see the same rows before and after, and content is verified so that corrupt rows are
    not carried over as valid. Tables that are already compact are skipped.
    """
    for table in filter(store.has, tables or store.tables()):
        folders = store.folders(table)
        n_tasks = _n_tasks(store, folders)
        if len(folders) > 1 or (
            not table.searched_by and count_data_files(store, table) > 2 * n_tasks
        ):
            store.replace(
                table, store.read(table).coalesce(n_tasks), store.n_rows(folders)
            )
            _verify_compacted_content(store, table, folders, store.folders(table))
    store.commit()


def compact_recent(store: Store) -> None:
    """Apply size-tiered compaction, merging a table's newest folders once four are of similar size.

    When called after every run, this keeps both the folder count and write amplification
    logarithmic in the number of runs. A large old folder is skipped until the newer ones reach its
    size, and external folders are always skipped. The caller commits.
    """

    def compact_folders(table: Table, start_index: int) -> None:
        folders = store.folders(table)[start_index:]
        n_tasks = _n_tasks(store, folders)
        store.rewrite(table, start_index, lambda df: df.coalesce(n_tasks))
        _verify_compacted_content(
            store, table, folders, store.folders(table)[start_index:]
        )

    jobs = []
    for table in store.tables():
        sizes = [store.n_rows([folder]) for folder in store.folders(table)]
        if (start_index := find_compaction_start(sizes)) < len(sizes):
            jobs.append(partial(compact_folders, table, start_index))
    run_concurrently(store.spark, *jobs)


def find_compaction_start(sizes: Sequence[int | None]) -> int:
    """Return the index from which folders are merged into one, given their sizes, oldest first.

    A folder's tier is the logarithm of the largest size among it and all newer folders. A merge
    that would fill the next tier includes that tier too, so its rows are written only once.
    """
    known_sizes = list(takewhile(lambda size: size is not None, reversed(sizes)))[::-1]
    offset = len(sizes) - len(known_sizes)
    start_index = len(known_sizes)
    while True:
        tiers = list(accumulate(map(_size_tier, reversed(known_sizes)), max))[::-1]
        full_tiers = [
            tier
            for tier, n_folders in Counter(tiers).items()
            if n_folders >= _COMPACTION_FAN_IN
        ]
        if not full_tiers:
            return offset + start_index
        start_index = tiers.index(max(full_tiers))
        known_sizes[start_index:] = [sum(known_sizes[start_index:])]


def count_data_files(store: Store, table: Table) -> int:
    """Return the number of data files read by a full table scan."""
    return len(store.read_files(table).inputFiles())


def _verify_compacted_content(
    store: Store, table: Table, source_folders: list[str], compacted_folders: list[str]
) -> None:
    """Verify that compaction did not carry over corrupt data.

    Source folders are re-read only for keyed tables, where compaction drops superseded rows.
    """
    if not table.key:
        require_same_rows(store, source_folders, store, compacted_folders)
    elif store.written_content(source_folders) not in (
        None,
        store.present_content(table, source_folders),
    ):
        raise OSError(f"{table.name} no longer has the rows that were written to it.")


def _size_tier(n_rows: int) -> int:
    return (
        0
        if n_rows < _COMPACTION_FAN_IN
        else 1 + _size_tier(n_rows // _COMPACTION_FAN_IN)
    )


def _n_tasks(store: Store, folders: Sequence[str]) -> int:
    n_bytes = sum(
        HadoopFileSystem(store.spark, path).size(path)
        for path in map(store.locate, folders)
    )
    return max(_MIN_TASKS, n_bytes // _TARGET_FILE_BYTES)
