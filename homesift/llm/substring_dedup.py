"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A suffix array only finds duplicate windows within
one shard, so the corpus is partitioned such that identical windows land in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length.
   Identical windows have the same anchor, and adjacent windows usually do.
2. Anchors are counted across the corpus. A window with a unique anchor cannot be a duplicate.
3. The remaining windows get a partition key (``route``) from their anchor, and are shuffled by that
   key as chunks of text.
4. Each shard builds a suffix array over its chunks. Adjacent suffixes with a common prefix of
   ``min_bytes`` are identical windows, and all but the first occurrence are removed.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homesift.functions.sql import exprs, with_columns, with_columns_evaluated_once
from homesift.llm import spill
from homesift.llm.anchors import route_candidate_windows
from homesift.llm.arrays import (
    flatten_binary,
    run_boundaries,
    iter_slices,
    iter_weighted_slices,
)
from homesift.llm.columns import (
    TEXT_BYTES,
    with_doc_key,
    restore_passthrough_columns,
    alias_passthrough_columns,
    split_skewed_ids,
)
from homesift.llm.induced_sorting import MAX_PREFIX, SuffixArray, sort_suffixes
from homesift.operators.skew import HotKeys, lookup_join, salted_join

# A chunk with null bytes is an exact copy of an earlier one, so all its windows are duplicates.
_CHUNK_SCHEMA = "route bigint, doc_id bigint, start int, n_windows int, bytes binary"
_CHUNK_ARROW_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
_REPEAT_SCHEMA = "doc_id bigint, start int, n_windows int"
# Appended to every chunk. This byte never occurs in UTF-8, so matches and runs stop at it.
_CHUNK_TERMINATOR = b"\xff"
_SEGMENT_BATCH_SIZE = 1 << 14
_SUFFIX_BATCH_SIZE = 1 << 15
_CHUNK_CACHE_BYTES = 1 << 25
# Hot key detection counts this many bytes as one row, so by default a route is hot above 16 MB.
_BYTES_PER_ROW = 32


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 3 << 19,
    block: int = 1 << 21,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in
    the same document. Matches never span documents, may overlap, and are evaluated on the original
    input. Adds two columns: ``removed``, the maximal removed spans as ``start`` and ``stop`` byte
    offsets into the UTF-8 text, and ``kept``, the remaining bytes. ``kept`` is binary because a
    span may end inside a multi-byte character.

    A new shard starts after ``shard_bytes``, but routes are never split, so a shard may be much
    larger. Shards are sorted on disk, with ``block`` suffixes in memory at a time.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns are passed through unless an output column has the same name. Texts are never
    truncated, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_PREFIX}.")
    needs_surrogate_ids = _has_null_or_duplicate_ids(docs)
    prepared = (
        _assign_surrogate_ids(docs)
        if needs_surrogate_ids
        else alias_passthrough_columns(docs, "doc_id", "text")
    )
    unskewed, skewed = split_skewed_ids(with_columns(prepared, bytes=TEXT_BYTES))
    # All three consumers of the texts reuse this shuffle. Ids are already non-null, but without the
    # explicit filter Spark would infer it for only some consumers and shuffle twice.
    unskewed = unskewed.filter("doc_id IS NOT NULL").repartition("doc_id")
    texts = _deduplicate_by_id(unskewed).union(_deduplicate_by_id(skewed))

    chunks = _pieces(
        texts, route_candidate_windows(texts, min_bytes, _total_bytes(docs)), min_bytes
    )
    repeats = (
        chunks.repartition("route")
        .sortWithinPartitions("route", "doc_id", "start")
        .mapInArrow(
            partial(_find_repeats_in_partition, min_bytes, shard_bytes, block),
            _REPEAT_SCHEMA,
        )
    )
    span_expr = (
        f"named_struct('start', start, 'stop', start + n_windows + {min_bytes - 1})"
    )
    spans = repeats.groupBy("doc_id").agg(
        expr(f"sort_array(collect_list({span_expr})) AS spans")
    )

    joined = unskewed.join(spans, "doc_id", "left")
    joined = joined.unionByName(salted_join(skewed, spans, ["doc_id"], "left"))
    if needs_surrogate_ids:
        joined = with_columns(joined, doc_id="doc_key.id")
    return restore_passthrough_columns(
        _merge_spans(joined), docs, removed="removed", kept=_REMAINING_TEXT_EXPR
    )


# array_join only accepts strings. Casting between binary and string preserves the bytes.
_REMAINING_TEXT_EXPR = """CAST(array_join(zip_with(
    concat(array(0), removed.stop), concat(removed.start, array(length(bytes))),
    (low, high) -> CAST(substring(bytes, low + 1, high - low) AS string)), '') AS binary)"""


def _has_null_or_duplicate_ids(docs: DataFrame) -> bool:
    return (
        not docs.groupBy("doc_id")
        .count()
        .filter("doc_id IS NULL OR count > 1")
        .isEmpty()
    )


def _assign_surrogate_ids(docs: DataFrame) -> DataFrame:
    """Apply ``with_doc_key`` and replace ``doc_id`` with an order-preserving id per document."""
    # The SHA-256 digest distinguishes texts that share an id and whose short hashes collide.
    keyed_docs = with_columns(
        with_doc_key(docs).drop("doc_id"), digest=f"unhex(sha2({TEXT_BYTES}, 256))"
    )
    join_keys = ["doc_key", "digest"]
    sorted_keys = keyed_docs.select(*join_keys).distinct().orderBy(*join_keys)
    surrogate_ids = with_columns(sorted_keys, doc_id="monotonically_increasing_id()")
    return lookup_join(keyed_docs, surrogate_ids, join_keys, "left").drop("digest")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``. Rows with the same id have identical bytes at this point."""
    return df.groupBy("doc_id").agg(expr("max(bytes) AS bytes"))


def _total_bytes(docs: DataFrame) -> int:
    return docs.agg(expr(f"sum(length({TEXT_BYTES}))")).first()[0] or 0


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` into ``removed``. Starts and stops must be sorted."""
    first_spans = "filter(spans, (span, n) -> n = 0 OR span.start > spans[n - 1].stop)"
    last_spans = "filter(spans, (span, n) -> n = size(spans) - 1 OR span.stop < spans[n + 1].start)"
    merged_span = "named_struct('start', first.start, 'stop', last.stop)"
    merged_spans = (
        f"zip_with({first_spans}, {last_spans}, (first, last) -> {merged_span})"
    )
    return with_columns_evaluated_once(df, removed=f"coalesce({merged_spans}, array())")


def _pieces(texts: DataFrame, segments: DataFrame, min_bytes: int) -> DataFrame:
    weight = f"(n_windows + {min_bytes}) / {_BYTES_PER_ROW}"
    hot_keys = HotKeys(segments.filter("is_frequent"), ["route"], weight=weight)
    segment_expr = "struct(start, n_windows, route, is_frequent, is_frequent AND _n_tasks > 1 AS is_hot)"
    segments_by_doc = (
        hot_keys.with_task_counts(segments)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*exprs(f"collect_list({segment_expr}) AS stretches"))
    )
    return (
        texts.join(segments_by_doc, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_split_into_chunks, min_bytes), _CHUNK_SCHEMA)
    )


class _RecentChunkCache:
    """A size-bounded set of chunks. The suffix array still finds duplicates of evicted chunks."""

    def __init__(self) -> None:
        self._pieces: set[bytes] = set()
        self._n_bytes = 0

    def add(self, chunk: bytes) -> bool:
        """Add a chunk and return True if it was not already cached."""
        if chunk in self._pieces:
            return False
        if self._n_bytes > _CHUNK_CACHE_BYTES:
            self._pieces, self._n_bytes = set(), 0
        self._pieces.add(chunk)
        self._n_bytes += sys.getsizeof(chunk)
        return True


def _split_into_chunks(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text chunks of the routed segments. Documents must be sorted by id.

    Skew from frequent anchors is mitigated in two ways. Each task emits the bytes of identical
    chunks only once. For a hot anchor, whose chunks may all be distinct, each window is routed by
    its own hash instead of by the anchor.
    """
    seen_chunks = _RecentChunkCache()

    def iter_chunks(
        text, doc_id, start, n_windows, route, is_frequent, is_hot
    ) -> Iterator[tuple]:
        chunk = text[start : start + n_windows + min_bytes - 1]
        if is_hot and n_windows == 1:
            route = xxhash.xxh64_intdigest(chunk) >> 1
            is_hot = False
        if is_frequent and not seen_chunks.add(chunk):
            yield doc_id, doc_id, start, n_windows, None
        elif is_hot:
            for window_start in range(start, start + n_windows):
                yield from iter_chunks(text, doc_id, window_start, 1, route, True, True)
        else:
            yield route, doc_id, start, n_windows, chunk + _CHUNK_TERMINATOR

    for batch in batches:
        segment_counts = batch["stretches"].value_lengths().to_numpy()
        for doc_slice in iter_weighted_slices(segment_counts, _SEGMENT_BATCH_SIZE):
            docs = batch[doc_slice]
            texts, doc_ids = docs["bytes"].to_pylist(), docs["doc_id"].to_pylist()
            chunks = [
                chunk
                for row, *segment in _coalesce_segments(docs["stretches"])
                for chunk in iter_chunks(texts[row], doc_ids[row], *segment)
            ]
            columns = map(pa.array, zip(*chunks), _CHUNK_ARROW_TYPES)
            yield pa.record_batch(
                list(columns), ["route", "doc_id", "start", "n_windows", "bytes"]
            )


def _coalesce_segments(segments_by_doc: pa.ListArray) -> Iterator[tuple]:
    """Return sorted ``(row, *segment)`` tuples, merging adjacent infrequent segments of a route."""
    rows = np.arange(len(segments_by_doc)).repeat(
        segments_by_doc.value_lengths().to_numpy()
    )
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in segments_by_doc.flatten().flatten()
    ]
    order = np.lexsort((fields[0], rows))
    start, n_windows, route, is_frequent, is_hot = (field[order] for field in fields)
    extends_previous = (
        (rows[1:] == rows[:-1])
        & (start[1:] == (start + n_windows)[:-1])
        & (route[1:] == route[:-1])
        & ~(is_frequent[1:] | is_frequent[:-1])
    )
    first = np.flatnonzero(np.concatenate([[True], ~extends_previous]))
    totals = np.add.reduceat(n_windows, first)
    columns = (
        rows[first],
        start[first],
        totals,
        route[first],
        is_frequent[first],
        is_hot[first],
    )
    return zip(*(column.tolist() for column in columns))


def _find_repeats_in_partition(
    min_bytes: int, shard_bytes: int, block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = _assign_shards(_deduplicate_chunk_bytes(batches), shard_bytes)
    for _, shard_batches in groupby(shards, key=lambda pair: pair[0]):
        yield from _find_repeats_in_shard(
            (batch for _, batch in shard_batches), min_bytes, block
        )


def _deduplicate_chunk_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Null out duplicate chunk bytes sent by different tasks, to avoid sorting them again."""
    seen_chunks = _RecentChunkCache()
    for batch in batches:
        chunks = batch["bytes"].to_pylist()
        deduped = [
            chunk if chunk and seen_chunks.add(chunk) else None for chunk in chunks
        ]
        yield batch.drop_columns("bytes").append_column(
            "bytes", pa.array(deduped, pa.binary())
        )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to chunks sorted by route, keeping each route within one shard."""
    n_bytes, last_route, last_shard = 0, None, 0
    for batch in batches:
        routes = batch["route"].to_numpy()
        _, offsets = flatten_binary(batch["bytes"].fill_null(b""))
        route_bounds = run_boundaries(routes)
        shard_ids = (n_bytes + offsets[route_bounds[:-1]]) // shard_bytes
        if routes[0] == last_route:
            shard_ids[0] = last_shard
        shard_bounds = run_boundaries(shard_ids)
        for start, stop in zip(shard_bounds, shard_bounds[1:]):
            yield shard_ids[start], batch[route_bounds[start] : route_bounds[stop]]
        n_bytes = n_bytes + offsets[-1]
        last_route = routes[-1]
        last_shard = shard_ids[-1]


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], min_bytes: int, block: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows in one shard.

    Relies on identical windows sharing a route, and on each route's chunks being in corpus order.
    """
    with spill.create_spill_file() as text_file, spill.create_spill_file() as chunk_file:
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null()).select(
                ["doc_id", "start", "n_windows"]
            )
            batch = batch.filter(batch["bytes"].is_valid())
            data, offsets = flatten_binary(batch["bytes"])
            fields = (
                batch[name].to_numpy() for name in ("doc_id", "start", "n_windows")
            )
            chunk_file.write(
                np.column_stack([text_file.tell() + offsets[:-1], *fields])
            )
            text_file.write(data)
        text = spill.memory_map_array(text_file, np.uint8)
        offsets, doc_ids, starts, n_windows = (
            spill.memory_map_array(chunk_file, np.int64).reshape(-1, 4).T
        )

    parts = list(_iter_chunk_slices(n_windows, min_bytes, block))
    window_masks = (_window_start_mask(n_windows[part], min_bytes) for part in parts)
    is_window_start = spill.joined(window_masks, bool, block)
    suffixes = sort_suffixes(text, 256, min_bytes, block)
    is_repeat = _mark_duplicate_windows(suffixes, is_window_start, min_bytes, block)
    for part in parts:
        low = offsets[part.start]
        high = offsets[part.stop - 1] + n_windows[part.stop - 1]
        edges = (
            low + np.diff(is_repeat[low:high], prepend=False, append=False).nonzero()[0]
        )
        run_starts, run_stops = edges[::2], edges[1::2]
        chunk_idx = part.start + offsets[part].searchsorted(run_starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids[chunk_idx],
                "start": (starts[chunk_idx] + run_starts - offsets[chunk_idx]).astype(
                    np.int32
                ),
                "n_windows": (run_stops - run_starts).astype(np.int32),
            }
        )


def _iter_chunk_slices(
    n_windows: np.ndarray, min_bytes: int, block: int
) -> Iterator[slice]:
    for outer in iter_slices(len(n_windows), block):
        for inner in iter_weighted_slices(n_windows[outer] + min_bytes, block):
            yield slice(outer.start + inner.start, outer.start + inner.stop)


def _window_start_mask(n_windows: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the bytes in concatenated chunks at which a complete window starts."""
    lengths = np.column_stack([n_windows, np.full(len(n_windows), min_bytes)])
    return np.tile([True, False], len(n_windows)).repeat(lengths.ravel())


def _mark_duplicate_windows(
    suffixes: SuffixArray, is_window_start: np.ndarray, min_bytes: int, block: int
) -> np.ndarray:
    """Mark all but the earliest window in each group of suffixes sharing a ``min_bytes`` prefix."""
    is_repeat = spill.zeros(len(is_window_start), bool, block)
    # A group can span blocks, so carry over the earliest window of a block's last group, if any.
    carryover = np.zeros(0, suffixes.order.dtype)
    for part in iter_slices(len(is_window_start), min(block, _SUFFIX_BATCH_SIZE)):
        group_ids = np.cumsum(suffixes.common[part] < min_bytes)
        window_idx = is_window_start.take(suffixes.order[part]).nonzero()[0]
        windows = np.concatenate([carryover, suffixes.order[part][window_idx]])
        window_groups = np.concatenate(
            [np.zeros_like(carryover), group_ids[window_idx]]
        )
        bounds = run_boundaries(window_groups)
        earliest = np.minimum.reduceat(windows, bounds[:-1])
        is_repeat[windows[windows != earliest.repeat(np.diff(bounds))]] = True
        carryover = earliest[-1:][window_groups[-1:] == group_ids[-1]]
    return is_repeat
