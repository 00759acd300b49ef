"""Incremental backup of a set of tables, kept as a single copy in a separate store.

The manifest records the size and checksum of every file. A new backup therefore reuses only intact
folders from the previous one, and a restore rejects a damaged backup.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from math import ceil
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from homesift.functions.sql import collection_literal
from homesift.session import run_concurrently
from homesift.sources.files import HadoopFileSystem
from homesift.sources.store import Store, Table, is_external_folder, require_same_rows

_log = logging.getLogger(__name__)

# Backup metadata keys: the source-to-backup folder mapping, and the files in each backup folder.
_COPIES_KEY = "copies"
_FILES_KEY = "files"
# The source's metadata at backup time, and the folders of all its tables.
SOURCE_METADATA_KEY = "source_notes"
SOURCE_FOLDERS_KEY = "source_folders"


class DamagedFile(NamedTuple):
    """A backup file that is ``missing`` (or unreadable), ``changed`` or ``unexpected``."""

    folder: str
    name: str
    fault: str


class DamagedBackupError(OSError):
    """Raised when a backup fails its integrity check."""


class _FileMetadata(NamedTuple):
    n_bytes: int
    # None if the file was listed but not read.
    sha256: str | None
    modified_millis: int


_FileManifest = dict[str, dict[str, _FileMetadata]]


def write_backup(
    source: Store,
    tables: Table | Sequence[Table],
    path: str,
    scrub_bytes: int | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> list[DamagedFile]:
    """Back up the tables to ``path``. The previous backup stays current until this one commits.

    Store folders are immutable, so only those missing or damaged in the previous backup are copied.
    Any ``metadata`` is committed with the backup. Returns the damaged files that were repaired.

    All reused files are verified by checksum unless their total size exceeds ``scrub_bytes``. In
    that case all are still listed and modified files are read, but only about that many bytes of
    the rest. The subset rotates, so frequent backups of a large table eventually detect bit rot.
    """
    tables = [tables] if isinstance(tables, Table) else tables
    backup = open_backup_target(source, tables, path)
    table_by_folder = {
        folder: table for table in tables for folder in source.folders(table)
    }
    manifest = _load_manifest(backup)
    copies = {
        folder: copy
        for folder, copy in backup.notes.get(_COPIES_KEY, {}).items()
        if folder in table_by_folder
        and copy in manifest
        and not is_external_folder(folder)
    }
    expected = {copy: manifest[copy] for copy in copies.values()}

    def copy_folders(folders: Sequence[str]) -> list[str]:
        actions = (
            partial(_copy_folder, source, table_by_folder[folder], folder, backup)
            for folder in folders
        )
        copies.update(zip(folders, run_concurrently(source.spark, *actions)))
        return [copies[folder] for folder in folders]

    new_folders = copy_folders(
        [folder for folder in table_by_folder if folder not in copies]
    )
    actual = _inspect_files(
        backup,
        copies.values(),
        _build_scrub_predicate(backup, expected, new_folders, scrub_bytes),
    )
    if damaged_files := _diff_manifests(expected, actual):
        _log.warning(
            "Repairing %d files of the copy at %s, first %s",
            len(damaged_files),
            path,
            damaged_files[0],
        )
        damaged_folders = {file.folder for file in damaged_files}
        actual |= _inspect_files(
            backup,
            copy_folders(
                [
                    folder
                    for folder in table_by_folder
                    if copies[folder] in damaged_folders
                ]
            ),
        )

    for table in tables:
        backup.set_folders(
            _as_plain_table(table), [copies[folder] for folder in source.folders(table)]
        )
    backup.notes = {
        **(metadata or {}),
        _COPIES_KEY: copies,
        _FILES_KEY: {
            copy: {
                name: file if file.sha256 else expected[copy][name]
                for name, file in actual[copy].items()
            }
            for copy in copies.values()
        },
        SOURCE_METADATA_KEY: source.notes,
        SOURCE_FOLDERS_KEY: [
            folder for table in source.tables() for folder in source.folders(table)
        ],
    }
    backup.commit()
    return damaged_files


def open_backup_target(source: Store, tables: Sequence[Table], path: str) -> Store:
    """Open the store at ``path``, checking that a backup of these tables can safely replace it."""
    backup = Store(source.spark, path, salvage=True)
    is_source = _qualified_path(backup) == _qualified_path(source)
    if is_source or (backup.tables() and _COPIES_KEY not in backup.notes):
        raise FileExistsError(f"{path} holds a store that is not a safety copy.")
    existing_tables = {table.name for table in backup.tables() if backup.folders(table)}
    if extra_tables := sorted(existing_tables - {table.name for table in tables}):
        raise FileExistsError(f"{path} also holds a copy of {', '.join(extra_tables)}.")
    return backup


def has_backup(spark: SparkSession, path: str) -> bool:
    """Return whether a backup was ever committed at ``path``, even if it is now damaged."""
    return Store(spark, path, salvage=True).version > 0


def open_backup(spark: SparkSession, path: str) -> Store:
    """Open the backup at ``path``."""
    backup = Store(spark, path)
    if _COPIES_KEY not in backup.notes:
        raise FileNotFoundError(f"There is no backup under {path}.")
    return backup


def open_verified_backup(spark: SparkSession, path: str) -> Store:
    """Open the backup at ``path`` and verify all its files against the manifest."""
    backup = open_backup(spark, path)
    if damaged_files := find_damaged_files(backup):
        raise DamagedBackupError(
            f"{backup.path} has {len(damaged_files)} bad files, first {damaged_files[0]}."
        )
    return backup


def find_damaged_files(backup: Store) -> list[DamagedFile]:
    """Read every file of a copy, and return those that are not as they were written."""
    manifest = _load_manifest(backup)
    return _diff_manifests(manifest, _inspect_files(backup, manifest))


def find_backup_folder(backup: Store, folder: str) -> str | None:
    """Return the backup folder for a source folder, or ``None`` if there is none."""
    return backup.notes.get(_COPIES_KEY, {}).get(folder)


def _copy_folder(source: Store, table: Table, folder: str, backup: Store) -> str:
    copy = backup.write_folder(
        _as_plain_table(table), source.read_files(table, [folder])
    )
    require_same_rows(source, [folder], backup, [copy])
    return copy


def _as_plain_table(table: Table) -> Table:
    """Return the table without keys or layout, so copied folders keep their layer order."""
    return Table(table.name, table.file_schema)


def _load_manifest(backup: Store) -> _FileManifest:
    folders = backup.notes.get(_FILES_KEY, {})
    return {
        folder: {
            name: _FileMetadata(*fields) for name, fields in folders[folder].items()
        }
        for folder in folders
    }


def _build_scrub_predicate(
    backup: Store,
    reused: _FileManifest,
    new_folders: Sequence[str],
    scrub_bytes: int | None,
) -> str:
    """Build a SQL predicate that selects the files to checksum in this backup."""
    files = [file for folder in reused.values() for file in folder.values()]
    n_bytes = sum(file.n_bytes for file in files)
    if scrub_bytes is None or n_bytes <= scrub_bytes:
        return "true"
    # A power of two rarely changes as the table grows, so no file is skipped indefinitely.
    n_groups = 1 << (ceil(n_bytes / max(scrub_bytes, 1)) - 1).bit_length()
    return f"""array_contains({collection_literal(new_folders, "array<string>")}, folder)
        OR modified_millis > {max(file.modified_millis for file in files)}
        OR crc32(name) % {n_groups} = {backup.version % n_groups}"""


def _inspect_files(
    backup: Store, folders: Collection[str], scrub_predicate: str = "true"
) -> _FileManifest:
    """List the folders' files, checksumming those matching ``scrub_predicate`` on the executors."""
    manifest: _FileManifest = {folder: {} for folder in folders}
    paths = list(
        filter(
            HadoopFileSystem(backup.spark, backup.path).exists,
            map(backup.locate, folders),
        )
    )
    if not paths:
        return manifest
    reader = backup.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    regexp_args = "_metadata.file_path, '^.*/([^/]+/[0-9]{9}-[0-9a-f]{12})/(.*)'"
    files = reader.load(paths).selectExpr(
        f"regexp_extract({regexp_args}, 1) AS folder",
        f"regexp_extract({regexp_args}, 2) AS name",
        "unix_millis(_metadata.file_modification_time) AS modified_millis",
        *("length", "content"),
    )
    checksummed, listed_only = (
        files.filter(condition).selectExpr(
            "folder", "name", "length", checksum, "modified_millis"
        )
        for condition, checksum in (
            (scrub_predicate, "sha2(content, 256)"),
            (f"NOT ({scrub_predicate})", "NULL"),
        )
    )
    for folder, name, *fields in checksummed.union(listed_only).collect():
        manifest[folder][name] = _FileMetadata(*fields)
    return manifest


def _diff_manifests(
    expected: _FileManifest, actual: _FileManifest
) -> list[DamagedFile]:
    def classify_fault(
        expected_file: _FileMetadata | None, actual_file: _FileMetadata | None
    ) -> str | None:
        if expected_file is None or actual_file is None:
            return "unexpected" if actual_file else "missing"
        is_same = (
            actual_file.n_bytes == expected_file.n_bytes
            and actual_file.sha256 in (None, expected_file.sha256)
        )
        return None if is_same else "changed"

    return [
        DamagedFile(folder, name, fault)
        for folder, files in expected.items()
        for name in sorted({*files, *actual[folder]})
        if (fault := classify_fault(files.get(name), actual[folder].get(name)))
    ]


def _qualified_path(store: Store) -> str:
    return HadoopFileSystem(store.spark, store.path).qualified(store.path)
