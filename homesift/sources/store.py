"""A store of Parquet tables with atomic multi-table commits.

Each write goes to a new folder. A small manifest, written last, lists the folders that make up each
table, and readers use the latest manifest. Data files are immutable, and a failed job leaves nothing
that is visible to readers or needs cleanup before a retry.

    <store>/manifests/000000007.json
    <store>/<table>/000000007-<random>/part-*.parquet

A store supports one writer at a time. Older manifests serve as its version history.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from homesift.functions.sql import exprs, with_columns
from homesift.operators.skew import (
    KEY_HASH,
    MaterializedFrame,
    first_per_key,
    materialize_with_stats,
    prefilter_history,
)
from homesift.schemas import Schema
from homesift.sources import key_index
from homesift.sources.files import HadoopFileSystem
from homesift.sources.tables import (
    conform_to_schema,
    require_non_null,
    read_table,
    require_columns,
)


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store."""

    name: str
    schema: Schema
    # Optional upsert key: a later row replaces an earlier row with the same key.
    key: Sequence[str] = ()
    # Files are clustered by a hash of these columns, so that lookups can skip most of them.
    searched_by: Sequence[str] = ()
    # Columns required in external files. The first one must also be non-null.
    required: Sequence[str] = ()
    # An integer column that increases over time. The manifest stores its min and max per folder.
    ranged_by: str | None = None

    @property
    def file_schema(self) -> Schema:
        """The physical schema of the table's files, including internal columns."""
        layer_field = {"_layer": "int"} if self.key else {}
        return {
            **self.schema,
            **layer_field,
            **({KEY_HASH: "bigint"} if self.searched_by else {}),
        }


class ContentFingerprint(NamedTuple):
    """A row count and checksum that are independent of row order and file layout."""

    n_rows: int
    # The sum of the row hashes.
    digest: int


class Store:
    """The store at ``path`` as of its latest commit, plus any changes made through this object.

    A missing store is treated as empty. An unreadable store raises, so it is never mistaken for an
    empty one, unless ``salvage`` is set to fall back to the latest readable commit. An earlier
    ``version`` can be read as long as its folders are retained, but cannot be committed to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        salvage: bool = False,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self.version = self._newest_version() if version is None else version
        manifest = self._newest_manifest(salvage)
        self._folders: dict[str, list[str]] = manifest["tables"]
        self._tables = {
            entry["name"]: Table(**entry) for entry in manifest.get("definitions", ())
        }
        # Statistics per managed folder: ``ContentFingerprint``, optional min/max and ``block_bits``.
        self._facts: dict[str, dict[str, int | None]] = manifest.get("folders", {})
        # Small metadata entries committed atomically with the tables, such as completed runs.
        self.notes: dict[str, Any] = manifest["notes"]

    def tables(self) -> list[Table]:
        """Return all tables written by any job."""
        return list(self._tables.values())

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written to."""
        return table.name in self._folders

    def folders(self, table: Table) -> list[str]:
        """Return the table's folder names, oldest first. Only external ones contain a colon."""
        return list(self._folders.get(table.name, ()))

    def n_rows(self, folders: Sequence[str]) -> int | None:
        """Return the total rows written to ``folders``, or ``None`` if any count is unknown."""
        counts = [self.fact(folder, "n_rows") for folder in folders]
        return None if None in counts else sum(counts)

    def written_content(self, folders: Sequence[str]) -> ContentFingerprint | None:
        """Return the write-time fingerprint of ``folders``, or ``None`` if any folder lacks one."""
        digests = [self.fact(folder, "digest") for folder in folders]
        return (
            None
            if None in digests
            else ContentFingerprint(self.n_rows(folders), sum(digests))
        )

    def present_content(
        self, table: Table, folders: Sequence[str]
    ) -> ContentFingerprint:
        """Compute the current fingerprint of ``folders`` with a full scan."""
        df = self.read_files(table, folders)
        return ContentFingerprint(*map(int, df.selectExpr(*_content(table)).first()))

    def fact(self, folder: str, name: str) -> int | None:
        """Return a statistic recorded when the folder was written."""
        return self._facts.get(folder, {}).get(name)

    def locate(self, folder: str) -> str:
        """Resolve a folder name to its full path."""
        return folder if is_external_folder(folder) else f"{self.path}/{folder}"

    def read(self, table: Table) -> DataFrame:
        """Read the table, merging upserts if it has a key."""
        folders = self.folders(table)
        if not table.key or len(folders) < 2:
            return self.read_files(table, folders).select(*table.schema)
        # The base layer is usually by far the largest, so avoid shuffling it for a few updates.
        updates = self.read_files(table, folders[1:])
        updated_keys = materialize_with_stats(updates.select(*table.key))
        if not updated_keys.fits_broadcast:
            return _get_latest_per_key(table, self.read_files(table, folders))
        base = self.read_files(table, folders[:1])
        join_condition = [
            base[column].eqNullSafe(updated_keys.rows[column]) for column in table.key
        ]
        unchanged = base.join(broadcast(updated_keys.rows), join_condition, "left_anti")
        return unchanged.select(*table.schema).union(
            _get_latest_per_key(table, updates)
        )

    def read_matching(
        self, table: Table, batch: MaterializedFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows of a keyed table whose key is in ``batch``, without shuffling other rows.

        Pass ``join_keys`` to match on a subset of the key columns.
        """
        join_keys = list(join_keys or table.key)
        if set(table.searched_by) <= set(join_keys):
            df = self.read_files_for(table, batch)
        else:
            df = self.read_files(table, self._folders_in_range(table, batch))
        df = _get_latest_per_key(table, prefilter_history(df, batch, join_keys))
        df = df if batch.fits_broadcast else df.join(batch.rows, join_keys, "left_semi")
        return df.select(*table.schema)

    def read_files_for(self, table: Table, batch: MaterializedFrame) -> DataFrame:
        """Read the files that may match ``batch``, pruning by min/max range and key index."""
        folders = self._folders_in_range(table, batch)
        if not table.searched_by:
            return self.read_files(table, folders)
        block_bits = {
            self.locate(folder): self.fact(folder, "block_bits") for folder in folders
        }
        return self._scan(
            table, key_index.prune_paths(block_bits, batch, table.searched_by)
        )

    def read_files(
        self, table: Table, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read every stored row in the table's ``folders`` (all by default), without deduplicating."""
        folders = self.folders(table) if folders is None else folders
        managed_paths = [
            self.locate(folder) for folder in folders if not is_external_folder(folder)
        ]
        df = self._scan(table, managed_paths)
        if external_paths := list(filter(is_external_folder, folders)):
            external_df = read_table(self.spark, table.file_schema, *external_paths)
            df = (
                require_non_null(external_df, table.required[:1])
                .select(*df.columns)
                .union(df)
            )
        return df

    def add(self, table: Table, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the rows as written.

        The file layout of an indexed table depends on the row count, so ``df`` is materialized and
        counted first. If it is cheap to compute, pass an upper bound as ``n_rows`` to skip that step.
        """
        return self._write(table, df, self.folders(table), n_rows)

    def replace(
        self, table: Table, df: DataFrame, n_rows: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(table, df, [], n_rows)

    def rewrite(
        self, table: Table, n_retained: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite all but the oldest ``n_retained`` folders, applying ``transform`` to their rows."""
        folders = self.folders(table)
        df = self.read_files(table, folders[n_retained:])
        df = _get_latest_per_key(table, df) if table.key else df
        self._write(
            table,
            transform(df),
            folders[:n_retained],
            self.n_rows(folders[n_retained:]),
        )

    def write_folder(
        self, table: Table, df: DataFrame, layer: int = 0, n_rows: int | None = None
    ) -> str:
        """Stage ``df`` in a new folder that is not yet part of the table, and return its name."""
        folder = f"{table.name}/{self.version + 1:09d}-{uuid.uuid4().hex[:12]}"
        df = conform_to_schema(df, table.schema)
        if table.key:
            df = with_columns(df, _layer=str(layer))
        if table.searched_by and n_rows is None:
            df, n_rows, *_ = materialize_with_stats(df)
        observation = Observation()
        path = self.locate(folder)
        block_bits = None
        range_exprs = (
            f"min({table.ranged_by}) AS low",
            f"max({table.ranged_by}) AS high",
        )
        stat_exprs = exprs(*_content(table), *(range_exprs if table.ranged_by else ()))
        df = df.observe(observation, *stat_exprs)
        if table.searched_by:
            block_bits = key_index.write_indexed(df, table.searched_by, path, n_rows)
        else:
            df.write.parquet(path)
        # Metrics observed before a shuffle would double-count retried tasks.
        if block_bits:
            stats = self._scan(table, [path]).agg(*stat_exprs).first().asDict()
        else:
            stats = observation.get
        self._facts[folder] = {
            **stats,
            "digest": int(stats["digest"]),
            "block_bits": block_bits,
        }
        return folder

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as an external folder of the table, without copying it."""
        fs = HadoopFileSystem(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        require_columns(self.spark, path, table.required)
        self.set_folders(table, [*self.folders(table), fs.qualified(path)])

    def set_folders(self, table: Table, folders: Sequence[str]) -> None:
        """Set the table's folder list. The folders must already be written."""
        self._tables[table.name], self._folders[table.name] = table, list(folders)

    def revert(self, table: Table, previous_store: "Store") -> None:
        """Roll the table back to the folders it had in an earlier version of this store."""
        self.set_folders(table, previous_store.folders(table))
        self._facts |= previous_store._facts

    def commit(self) -> None:
        """Publish all changes atomically. Fails if another writer has committed in the meantime."""
        version = self.version + 1
        manifest = {"version": version, "tables": self._folders, "notes": self.notes}
        manifest["definitions"] = [asdict(table) for table in self.tables()]
        manifest["folders"] = {
            folder: self._facts[folder]
            for folder in self._used()
            if folder in self._facts
        }
        self._files.publish_text(
            self._manifest(version), json.dumps(manifest, indent=1)
        )
        self.version = version
        self._files.write_text(self._hint, str(version))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed writes, for a retention policy to delete."""
        referenced = set(self._used())
        return [
            self.locate(folder)
            for table in self._folders
            for name in self._files.names_in(f"{self.path}/{table}")
            if (folder := f"{table}/{name}") not in referenced
        ]

    @property
    def _hint(self) -> str:
        return f"{self.path}/manifests/_recent"

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version:09d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by probing forward from the version hint.

        Falls back to listing the manifests if there is no valid hint.
        """
        hint = self._files.try_read_text(self._hint)
        if hint.isdigit() and self._files.exists(self._manifest(int(hint))):
            version = int(hint)
            while self._files.exists(self._manifest(version + 1)):
                version += 1
            return version
        names = self._files.names_in(f"{self.path}/manifests")
        return int(names[-1].removesuffix(".json")) if names else 0

    def _newest_manifest(self, salvage: bool) -> dict[str, Any]:
        for version in range(self.version, 0, -1):
            try:
                manifest = json.loads(self._files.read_text(self._manifest(version)))
                if (
                    not isinstance(manifest, dict)
                    or not {"tables", "notes"} <= manifest.keys()
                ):
                    raise ValueError(f"{self._manifest(version)} is not a manifest.")
                return manifest
            except (ValueError, Py4JJavaError):
                if not salvage:
                    raise
        return {"tables": {}, "notes": {}}

    def _folders_in_range(self, table: Table, batch: MaterializedFrame) -> list[str]:
        """Prune folders by the manifest's min/max statistics, so skipped ones are never listed."""
        if table.ranged_by not in batch.ranges:
            return self.folders(table)
        batch_min, batch_max = batch.ranges[table.ranged_by]

        def overlaps_batch(folder: str) -> bool:
            folder_min = self.fact(folder, "low")
            folder_max = self.fact(folder, "high")
            return folder_min is None or (
                folder_min <= batch_max and batch_min <= folder_max
            )

        return (
            []
            if batch_min is None
            else list(filter(overlaps_batch, self.folders(table)))
        )

    def _used(self) -> list[str]:
        return [folder for folders in self._folders.values() for folder in folders]

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return read_table(
            self.spark, table.file_schema, *paths, recursiveFileLookup=True
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained_folders: list[str],
        n_rows: int | None,
    ) -> DataFrame:
        folder = self.write_folder(table, df, len(retained_folders), n_rows)
        self.set_folders(table, [*retained_folders, folder])
        return self.read_files(table, [folder]).select(*table.schema)


def is_external_folder(folder: str) -> bool:
    """Return whether a table folder is outside the store, where other writers could modify it."""
    return ":" in folder


def require_same_rows(
    source: Store,
    source_folders: Sequence[str],
    target: Store,
    target_folders: Sequence[str],
) -> None:
    """Raise if the recorded row counts or fingerprints of the source and target folders differ.

    Statistics that are unknown for the source are not checked.
    """
    for get_stat in (Store.n_rows, Store.written_content):
        if get_stat(source, source_folders) not in (
            None,
            get_stat(target, target_folders),
        ):
            source_paths = " or ".join(map(source.locate, source_folders))
            raise OSError(
                f"{source_paths} no longer has the rows that were written to it."
            )


def _content(table: Table) -> list[str]:
    columns = ", ".join(f"`{name}`" for name in table.file_schema if name != KEY_HASH)
    digest = f"coalesce(sum(CAST(xxhash64({columns}) AS decimal(28))), 0)"
    return ["count(*) AS n_rows", f"string({digest}) AS digest"]


def _get_latest_per_key(table: Table, df: DataFrame) -> DataFrame:
    return first_per_key(df, table.key, ["_layer DESC"]).select(*table.schema)
