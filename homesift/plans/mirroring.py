"""Disaster recovery: mirror a full store to another location and recover a new store from it.

The backup exists to roll back a bad run, so it holds only the data a run can corrupt. It has no
ledger, so a store recovered from it would reprocess every URL. A mirror holds all tables as of a
single commit, along with each streaming job's progress at that commit.
"""

import uuid
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from homesift.session import run_concurrently
from homesift.sources.backup import (
    SOURCE_FOLDERS_KEY,
    SOURCE_METADATA_KEY,
    DamagedFile,
    open_backup_target,
    open_verified_backup,
    write_backup,
)
from homesift.sources.files import HadoopFileSystem
from homesift.sources.listing_store import RECOVERED_FROM_KEY
from homesift.sources.store import Store, Table, require_same_rows
from homesift.sources.stream_progress import copy_checkpoints, restore_checkpoints

# Mirror metadata keys: the id of its current state, the source commit version, the source table
# layouts, and the checksums of the copied checkpoint files.
_STATE_ID = "state_id"
_SOURCE_VERSION = "source_version"
_LAYOUTS = "layouts"
_CHECKPOINT_FILES = "checkpoint_files"


def mirror_store(
    store: Store, path: str, scrub_bytes: int | None = None
) -> list[DamagedFile]:
    """Sync the store to the mirror at ``path`` and return any damaged files found in the mirror.

    Like a backup, this copies only new or damaged folders, and the previous mirror stays valid
    until the new one is complete. The store is only read, so its writer can keep running.
    Another store's mirror is never overwritten, even if both stores were created at the same path.
    """
    if not store.version:
        raise FileNotFoundError(f"There is no store at {store.path}.")
    if _is_subpath(store.spark, path, store.path):
        raise ValueError(f"A mirror at {path} would be lost together with its store.")
    mirror = open_backup_target(store, store.tables(), path)
    if _STATE_ID in mirror.notes and not _shares_lineage(store, mirror):
        raise FileExistsError(
            f"{path} is the mirror of another store than {store.path}."
        )

    state_id = uuid.uuid4().hex
    metadata = {
        _STATE_ID: state_id,
        _SOURCE_VERSION: store.version,
        _LAYOUTS: [asdict(table) for table in store.tables()],
        _CHECKPOINT_FILES: copy_checkpoints(store, f"{path}/checkpoints/{state_id}"),
    }
    return write_backup(store, store.tables(), path, scrub_bytes, metadata)


def recover_store(spark: SparkSession, mirror_path: str, path: str) -> Store:
    """Create a new store at ``path`` that resumes from the mirrored state.

    Recovery needs neither the original store nor its external files. Finished runs stay finished,
    and streaming jobs read only files whose rows are not in the mirror. Buckets and Bloom filters
    are rebuilt. A damaged mirror is rejected, and an interrupted recovery can be retried.
    """
    mirror = open_verified_backup(spark, mirror_path)
    store = Store(spark, path)
    if _STATE_ID not in mirror.notes:
        raise FileNotFoundError(f"{mirror_path} holds a safety copy, not a mirror.")
    if store.version:
        raise FileExistsError(f"There is already a store at {path}.")

    checkpoint_path = f"{mirror_path}/checkpoints/{mirror.notes[_STATE_ID]}"
    restore_checkpoints(store, checkpoint_path, mirror.notes[_CHECKPOINT_FILES])
    tables = [Table(**layout) for layout in mirror.notes[_LAYOUTS]]
    jobs = (partial(_recover_folders, mirror, table, store) for table in tables)
    for table, folders in zip(tables, run_concurrently(spark, *jobs)):
        store.set_folders(table, folders)
    store.notes = {
        **mirror.notes[SOURCE_METADATA_KEY],
        RECOVERED_FROM_KEY: mirror.notes[_STATE_ID],
    }
    store.commit()
    return store


def _recover_folders(mirror: Store, table: Table, store: Store) -> list[str]:
    folders = []
    for layer, mirror_folder in enumerate(mirror.folders(table)):
        df = mirror.read_files(table, [mirror_folder])
        folders.append(
            store.write_folder(table, df, layer, mirror.n_rows([mirror_folder]))
        )
        require_same_rows(mirror, [mirror_folder], store, folders[-1:])
    return folders


def _shares_lineage(store: Store, mirror: Store) -> bool:
    """Return whether the store was recovered from this mirror state or once had the same folders."""
    if store.notes.get(RECOVERED_FROM_KEY) == mirror.notes[_STATE_ID]:
        return True
    if store.version < mirror.notes[_SOURCE_VERSION]:
        return False
    store_at_version = Store(
        store.spark, store.path, version=mirror.notes[_SOURCE_VERSION]
    )
    folders = [
        folder
        for table in store_at_version.tables()
        for folder in store_at_version.folders(table)
    ]
    return folders == mirror.notes[SOURCE_FOLDERS_KEY]


def _is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    path_uri, folder_uri = (
        f"{HadoopFileSystem(spark, p).qualified(p)}/" for p in (path, folder)
    )
    return path_uri.startswith(folder_uri)
