"""Detect and repair individual damaged folders in a store.

A restore rewrites all listings and rolls back every run since the backup. That suits a bad run,
but is excessive for a missing or corrupt file. A repair neither rolls back runs nor rewrites
intact listings folders.
"""

from collections.abc import Callable, Container, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from homesift.plans.maintenance import default_backup_path
from homesift.session import run_concurrently
from homesift.sources import key_index
from homesift.sources.backup import find_backup_folder
from homesift.sources.files import HadoopFileSystem
from homesift.sources.listing_store import (
    AD_KEYS,
    INHERITED_URLS,
    LISTINGS,
    rebuild_ad_keys,
    rebuild_inherited_urls,
)
from homesift.sources.store import Store, Table, is_external_folder, require_same_rows


class Fault(NamedTuple):
    """A folder that is ``missing``, ``unreadable`` or ``changed``, or has a ``bad_filter``."""

    table: Table
    folder: str
    kind: str


class RepairResult(NamedTuple):
    """The faults that were repaired, and those with no intact source to repair from."""

    mended: list[Fault]
    remaining: list[Fault]


def find_faults(store: Store, include: Container[str] | None = None) -> list[Fault]:
    """Verify store-managed folders against their write-time metadata.

    If given, ``include`` limits which folders are checked. The check needs no shuffle and collects
    two numbers per folder to the driver.
    """
    targets = [(t, folder) for t in store.tables() for folder in store.folders(t)]
    targets = [
        (table, folder)
        for table, folder in targets
        if include is None or folder in include
    ]
    targets = [
        (table, folder) for table, folder in targets if not is_external_folder(folder)
    ]
    fault_kinds = run_concurrently(
        store.spark, *(partial(_check_folder, store, *target) for target in targets)
    )
    return [Fault(*target, kind) for target, kind in zip(targets, fault_kinds) if kind]


def repair_store(
    store: Store, backup_path: str | None = None, mirror_path: str | None = None
) -> RepairResult:
    """Repair every fault that has an intact source, in a single commit.

    Each folder is restored from the backup at ``backup_path``, falling back to the mirror, and
    keeps its position in the table. Bloom filters are rebuilt from their folders, and ad keys and
    inherited URLs from their source tables. A folder with no intact copy is left unchanged; if the
    last run wrote it, a restore rolls it back.
    """
    replica_paths = filter(
        None, [backup_path or default_backup_path(store), mirror_path]
    )
    replicas = [Store(store.spark, path, salvage=True) for path in replica_paths]
    faults = find_faults(store)
    remaining = [
        fault for fault in faults if not _replace_folder(store, replicas, fault)
    ]

    damaged_tables = {fault.table.name for fault in remaining}
    if INHERITED_URLS.name in damaged_tables:
        rebuild_inherited_urls(store)
    if AD_KEYS.name in damaged_tables and LISTINGS.name not in damaged_tables:
        rebuild_ad_keys(store)
    remaining = [
        fault for fault in remaining if fault.folder in store.folders(fault.table)
    ]

    if repaired := [fault for fault in faults if fault not in remaining]:
        store.commit()
    return RepairResult(repaired, remaining)


def _replace_folder(store: Store, replicas: Sequence[Store], fault: Fault) -> bool:
    table, folder, kind = fault
    source_store, source_folder = store, folder
    if kind != "bad_filter":
        for source_store in replicas:
            source_folder = find_backup_folder(source_store, folder)
            if source_folder and not _check_folder(source_store, table, source_folder):
                break
        else:
            return False
    folders = store.folders(table)
    df = source_store.read_files(table, [source_folder])
    layer = folders.index(folder)
    folders[layer] = store.write_folder(
        table, df, layer, source_store.n_rows([source_folder])
    )
    require_same_rows(store, [folder], store, [folders[layer]])
    store.set_folders(table, folders)
    return True


def _check_folder(store: Store, table: Table, folder: str) -> str | None:
    path = store.locate(folder)
    block_bits = store.fact(folder, "block_bits")
    if not HadoopFileSystem(store.spark, path).exists(path):
        return "missing"
    actual_stats = _try_read(partial(store.present_content, table, [folder]))
    if actual_stats is None:
        return "unreadable"
    if any(
        store.fact(folder, name) not in (None, value)
        for name, value in actual_stats._asdict().items()
    ):
        return "changed"
    check_bloom_filter = partial(
        key_index.is_bloom_filter_valid, store.spark, path, block_bits
    )
    return "bad_filter" if block_bits and not _try_read(check_bloom_filter) else None


def _try_read[T](read_fn: Callable[[], T]) -> T | None:
    """Return ``read_fn()``, or ``None`` on a file read error. Cluster and other errors propagate."""
    try:
        return read_fn()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return None
