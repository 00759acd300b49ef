"""Write pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file can't distinguish a record header from matching bytes in a payload,
which may itself be an entire archive. However, each record determines the offset of the next, and
the first record is at offset 0. Tasks therefore only list *candidate* records and their successors.
The actual records are the candidates reachable by following that chain from the start of the file.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homesift.functions.sql import exprs, with_columns
from homesift.llm import warc_records
from homesift.llm.arrays import iter_weighted_slices
from homesift.llm.shared_files import locate
from homesift.operators.skew import lookup_join, saved, checkpoint_with_aggregates
from homesift.sources.files import HadoopFileSystem
from homesift.sources.tables import write_table

_MANIFEST_FILE = "manifest.parquet"
_RECORD_KEY = ["path", "offset"]
_CANDIDATE_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORD_SCHEMA = """path string, offset bigint, record_type string, page_id bigint, url string,
    refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"""
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` stores the payload, and the others become revisit records. Files roll over once they
    reach ``file_bytes``. Pages have no timestamp, so every record uses ``date``.

    Returns the manifest (the ``path`` and ``length`` of each archive), which is also written to the
    folder. Spark commits it, so it never lists orphaned files from failed or duplicate tasks.

    A null ``html`` is written as an empty payload, and a null or empty URL as ``about:blank``. URL
    characters outside printable ASCII are percent-encoded. Pages with a null id are never the
    target of a revisit. Duplicate rows each get their own record, of the same type. Pages and URLs
    are never truncated. Other columns are ignored, and empty input produces an empty manifest.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.names_in(folder, with_hidden=True):
        raise FileExistsError(folder)
    fs.make_folder(folder)

    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    # Deduplicate on SHA-256, which has no known collisions, unlike the SHA-1 stored in the records.
    payloads = with_columns(
        payloads, url="make_valid_utf8(url)", content="unhex(sha2(payload, 256))"
    )
    originals = (
        payloads.where(f"length(payload) >= {min_revisit_bytes}")
        .select("content", "page_id", "url")
        .groupBy("content")
        .agg(*exprs("count(*) AS n_pages", "max(struct(page_id, url)) AS original"))
        .where("n_pages > 1 AND original.page_id IS NOT NULL")
        .drop("n_pages")
    )
    records = lookup_join(payloads, originals, ["content"], "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id = original.page_id, NULL, original) AS original",
    )
    write_partition = partial(
        _write_files, fs.qualified(folder), compress, file_bytes, date
    )
    manifest = records.mapInArrow(write_partition, "path string, length bigint")
    return write_table(manifest, f"{folder}/{_MANIFEST_FILE}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` and ``length`` from the manifest, or else a folder listing."""
    if HadoopFileSystem(spark, folder).exists(f"{folder}/{_MANIFEST_FILE}"):
        return spark.read.parquet(f"{folder}/{_MANIFEST_FILE}")
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path", "length")


def read_archives(archives: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read ``archives`` in splits of ``split_bytes`` and return one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``page_id``, ``url``, ``payload``,
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1). Revisit records have a null payload, the
    size and digest of the original payload, and the original page's id in ``refers_to``.

    Files named ``*.gz`` must have one gzip member per record. Empty files produce no rows. If the
    record chain is broken, as in a truncated file, the read fails with the offset in the error.
    """
    spark = archives.sparkSession
    splits = archives.select("path", "length").where("length > 0").distinct()
    splits = with_columns(
        splits, offset=f"explode(sequence(0L, length - 1, {split_bytes}L))"
    )
    splits, (n_splits, max_split_index) = checkpoint_with_aggregates(
        splits, "count(*)", f"coalesce(max(offset) DIV {split_bytes}, 0)"
    )
    # Batch several splits per task, but use at least one task per core if there are enough splits.
    n_tasks = max(
        1, min(n_splits, spark.sparkContext.defaultParallelism), n_splits // 16
    )

    scan_partition = partial(_find_candidates, split_bytes)
    candidates = saved(
        splits.repartition(n_tasks).mapInArrow(scan_partition, _CANDIDATE_SCHEMA)
    )
    entry_points = _entries(
        splits.where("offset = 0"), candidates, n_hops=max_split_index
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(_read_splits, split_bytes, to_arrow_schema(schema))
    return entry_points.repartition(n_tasks).mapInArrow(read_partition, schema)


def _entries(starts: DataFrame, candidates: DataFrame, n_hops: int) -> DataFrame:
    """Find the first record offset in each split reachable from ``starts``, using pointer jumping.

    Each candidate points to its ``exit``, the first offset on its chain past its own split. Each
    iteration follows the pointers from all offsets reached so far, then doubles the jump distance.
    """
    targets = candidates.selectExpr("path", "exit AS offset").union(
        starts.select("path", "offset")
    )
    pointers = candidates.drop("successor").join(
        targets.distinct(), _RECORD_KEY, "left_semi"
    )
    reached = starts
    for _ in range(n_hops.bit_length()):
        pointers = saved(pointers)
        frontier = reached.join(pointers, _RECORD_KEY).where("exit < length")
        reached = saved(
            reached.unionByName(frontier.selectExpr("path", "length", "exit AS offset"))
        )
        next_hops = pointers.selectExpr("path", "offset AS exit", "exit AS beyond")
        doubled = pointers.join(next_hops, ["path", "exit"])
        pointers = doubled.selectExpr(*_RECORD_KEY, "beyond AS exit")
    return reached


def _write_files(
    folder: str,
    compress: bool,
    file_bytes: int,
    date: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        warc_records.build_page_record(**page, date=date)
        for batch in batches
        for part in iter_weighted_slices(
            pc.binary_length(batch["payload"]).to_numpy(), _BUFFER_BYTES
        )
        for page in batch[part].to_pylist()
    )
    records = map(warc_records.compress_record, records) if compress else records
    for first_record in records:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
        fs, fs_path = locate(path)
        length = 0
        with fs.open_output_stream(fs_path, None, _BUFFER_BYTES) as file:
            for record in chain([first_record], records):
                length += file.write(record)
                if length >= file_bytes:
                    break
        yield pa.record_batch({"path": [path], "length": [length]})


def _find_candidates(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["offset"]
        is_compressed = path.endswith(".gz")
        magic = warc_records.GZIP_MAGIC if is_compressed else warc_records.PLAIN_MAGIC
        links = []
        with _open_buffered(path) as file:
            file.seek(start)
            for match in re.finditer(
                re.escape(magic), file.read(split_bytes + len(magic) - 1)
            ):
                file.seek(start + match.start())
                if warc_records.read_record(file, is_compressed, with_block=False):
                    links.append((start + match.start(), file.tell()))
        if links:
            offsets, successors = np.array(links).T.copy()
            exits = _find_chain_ends(offsets, successors)
            columns = {"offset": offsets, "successor": successors, "exit": exits}
            candidates = pa.record_batch({"path": [path] * len(links), **columns})
            # Drop candidates whose chain breaks before the end of the split.
            yield candidates.filter(exits >= min(start + split_bytes, split["length"]))


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset on its chain that is not itself a candidate."""
    ends = successors
    while True:
        next_idx = np.minimum(offsets.searchsorted(ends), len(offsets) - 1)
        has_next = offsets[next_idx] == ends
        if not has_next.any():
            return ends
        ends = np.where(has_next, ends[next_idx], ends)


def _read_splits(
    split_bytes: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = entry["path"]
        offset = entry["offset"]
        rows = []
        split_end = min((offset // split_bytes + 1) * split_bytes, entry["length"])
        with _open_buffered(path) as file:
            file.seek(offset)
            while (offset := file.tell()) < split_end:
                record = warc_records.read_record(
                    file, path.endswith(".gz"), with_block=True
                )
                if record is None:
                    raise ValueError(
                        f"{path} has no whole WARC record at offset {offset}."
                    )
                rows.append(
                    {
                        "path": path,
                        "offset": offset,
                        **warc_records.parse_page_record(record),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _open_buffered(path: str) -> BinaryIO:
    fs, fs_path = locate(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)
