"""Track streaming progress and reconcile Spark's checkpoints with the store, the source of truth.

Each batch ID is committed atomically with the batch's rows. Rolling back batches leaves Spark's
checkpoint ahead of the store. The job then resumes from a copy of the checkpoint that omits the
rolled-back batches but keeps the file source log, so Spark reprocesses their files and no earlier
ones.

    <store>/checkpoints/<job>, <job>.1, <job>.2, ...
"""

import json
import uuid
from collections.abc import Mapping
from itertools import count
from typing import Any

from homesift.sources.files import HadoopFileSystem
from homesift.sources.store import Store

# Keys in ``Store.notes``: the last batch ID per query ID, and the latest query ID per job.
_LAST_BATCHES_KEY = "last_batches"
_QUERY_IDS_KEY = "query_ids"


def get_last_batch_id(notes: Mapping[str, Any], query_id: str) -> int:
    """Return the query's last batch ID recorded in ``notes``, or -1 if there is none."""
    return notes.get(_LAST_BATCHES_KEY, {}).get(query_id, -1)


def record_batch(store: Store, job: str, query_id: str, batch_id: int) -> None:
    """Record ``batch_id`` as the job's latest batch in the store. The caller must commit."""
    store.notes.setdefault(_LAST_BATCHES_KEY, {})[query_id] = batch_id
    store.notes.setdefault(_QUERY_IDS_KEY, {})[job] = query_id


def roll_back_batches(
    store: Store, job: str, previous_notes: Mapping[str, Any]
) -> None:
    """Reset a job's progress to the batch recorded in ``previous_notes``. The caller must commit."""
    if query_id := store.notes.get(_QUERY_IDS_KEY, {}).get(job):
        record_batch(store, job, query_id, get_last_batch_id(previous_notes, query_id))


def resolve_checkpoint_dir(store: Store, job: str) -> str:
    """Return a checkpoint directory that resumes the job right after its last batch in the store."""
    fs = HadoopFileSystem(store.spark, store.path)
    base_dir = f"{store.path}/checkpoints/{job}"
    next_suffix = next(
        suffix for suffix in count(1) if not fs.exists(f"{base_dir}.{suffix}")
    )
    current_dir = f"{base_dir}.{next_suffix - 1}" if next_suffix > 1 else base_dir
    next_dir = f"{base_dir}.{next_suffix}"

    def list_batch_ids(log: str) -> set[int]:
        return set(map(int, filter(str.isdigit, fs.names_in(f"{current_dir}/{log}"))))

    if not (committed_ids := list_batch_ids("commits")):
        return current_dir
    last_batch_id = get_last_batch_id(
        store.notes, json.loads(fs.read_text(f"{current_dir}/metadata"))["id"]
    )
    if max(committed_ids) <= last_batch_id:
        return current_dir

    # To resume, Spark needs the offsets of the last two batches.
    required_ids = [
        batch_id for batch_id in (last_batch_id - 1, last_batch_id) if batch_id >= 0
    ]
    if not committed_ids & list_batch_ids("offsets") >= set(required_ids):
        raise RuntimeError(
            f"The store is back at batch {last_batch_id}, which {current_dir} no longer remembers."
            f" To read all landed files again, create the empty folder {next_dir}."
        )
    staging_dir = f"{store.path}/checkpoints/.{uuid.uuid4().hex}"
    fs.make_folder(staging_dir)
    log_files = [
        f"{log}/{batch_id}"
        for log in ("offsets", "commits")
        for batch_id in required_ids
    ]
    for name in ["metadata", "sources", *log_files] if required_ids else []:
        if fs.exists(f"{current_dir}/{name}"):
            fs.copy(f"{current_dir}/{name}", f"{staging_dir}/{name}")
    fs.rename(staging_dir, next_dir)
    return next_dir


def copy_checkpoints(store: Store, target: str) -> dict[str, str]:
    """Copy the checkpoints of all jobs to a new folder, and return the checksum of each file.

    Jobs may still be running. Their copied checkpoints are then ahead of ``store``, just as they
    would be after a rollback.
    """
    source_fs = HadoopFileSystem(store.spark, store.path)
    target_fs = HadoopFileSystem(store.spark, target)
    source = f"{store.path}/checkpoints"
    for job in source_fs.names_in(source):
        target_fs.make_folder(f"{target}/{job}")
        # Copy in the reverse of Spark's write order, so every copied entry has its prerequisites.
        for log in ("commits", "offsets", "sources", "metadata"):
            if source_fs.exists(f"{source}/{job}/{log}"):
                source_fs.copy(f"{source}/{job}/{log}", f"{target}/{job}/{log}")
    return target_fs.checksums(target)


def restore_checkpoints(
    store: Store, source: str, checksums: Mapping[str, str]
) -> None:
    """Restore a ``copy_checkpoints`` backup into a new store, unless it is already restored."""
    target_fs = HadoopFileSystem(store.spark, store.path)
    source_fs = HadoopFileSystem(store.spark, source)
    target = f"{store.path}/checkpoints"
    staging_dir = f"{store.path}/.{uuid.uuid4().hex}"
    if source_fs.checksums(source) != checksums:
        raise OSError(f"The checkpoints at {source} are not as they were written.")
    if checksums and not target_fs.exists(target):
        source_fs.copy(source, staging_dir)
        target_fs.rename(staging_dir, target)
    if target_fs.checksums(target) != checksums:
        raise FileExistsError(f"{target} holds the checkpoints of another store.")
