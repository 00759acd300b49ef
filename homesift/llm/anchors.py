"""Winnowing-based partitioning that co-locates identical windows of a corpus.

A window's anchor is the minimum hash over its substrings of two fifths of the window length
(Schleimer, Wilkerson and Aiken, 2003). Consecutive windows with the same anchor form a *span*.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homesift.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    flatten_binary,
    run_boundaries,
    splitmix64,
    iter_slices,
    expand_counts,
)

_SPAN_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_windows", "u1"),
        ("is_frequent", "?"),
    ]
)
# An anchor with more spans than this is considered frequent.
_MAX_RARE_COUNT = 16
_HASH_BATCH_SIZE = 1 << 15
_PARTITION_BATCH_SIZE = 1 << 23
_TEXT_BYTES_PER_BUCKET = 1 << 22


def route_candidate_windows(
    texts_df: DataFrame, window_bytes: int, total_bytes: int
) -> DataFrame:
    """Return the spans of ``texts_df`` (``doc_id``, ``bytes``) that may contain a duplicate window.

    The output columns are ``doc_id``, ``start``, ``n_windows``, ``route`` and ``is_frequent``. The
    last two depend only on the anchor. A rare anchor is routed by the lowest ``doc_id`` containing
    it, which keeps a duplicated passage together. A frequent anchor is routed by its own value,
    which spreads a large group of duplicates across all shards to avoid skew.
    """
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(4 * parallelism, total_bytes // _TEXT_BYTES_PER_BUCKET)
    return (
        # Sort so that a retried task sees the same batches.
        texts_df.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_partition_spans, window_bytes, n_buckets),
            "bucket bigint, stretches binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _route_bucket,
            "doc_id bigint, start int, n_windows int, route bigint, is_frequent boolean",
        )
    )


def _compute_window_anchors(
    data: bytes, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full window's anchor, and the indices of windows ending in a repeat of it."""
    n_words = max(1, window_bytes * 2 // 5 // 8)
    n_hashes = len(data) - 8 * n_words + 1
    hashes_per_window = window_bytes - 8 * n_words + 1
    words = sliding_uint64(data) * GOLDEN_RATIO
    words ^= words >> 29
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in range(0, 8 * n_words, 8):
        hashes += words[offset : offset + n_hashes]
        hashes *= GOLDEN_RATIO
    min_hashes, width = hashes, 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return (
        min_hashes.view(np.int64),
        np.flatnonzero(hashes[hashes_per_window:] == min_hashes[:-1]) + 1,
    )


def _partition_spans(
    window_bytes: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_binary(batch["bytes"])
        for chunk in iter_slices(len(data) - window_bytes + 1, _PARTITION_BATCH_SIZE):
            spans = _build_spans(
                data, offsets, batch["doc_id"].to_numpy(), chunk, window_bytes
            )
            if len(spans):
                yield _pack_by_bucket(spans, n_buckets)


def _build_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    chunk: slice,
    window_bytes: int,
) -> np.ndarray:
    """Build the spans for the windows that start within ``chunk`` of the concatenated texts."""
    change_points, anchors, recurrences = [], [], []
    for low in range(chunk.start, chunk.stop, _HASH_BATCH_SIZE):
        high = min(low + _HASH_BATCH_SIZE, chunk.stop) + window_bytes - 1
        min_hashes, recurring = _compute_window_anchors(
            data[low:high].tobytes(), window_bytes
        )
        run_starts = run_boundaries(min_hashes)[:-1]
        change_points.append(low + run_starts)
        anchors.append(min_hashes[run_starts])
        recurrences.append(low + recurring)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_ends = offsets[1:] - window_bytes + 1
    doc_bounds = np.concatenate([offsets, window_ends]).clip(chunk.start, chunk.stop)
    splits = np.sort(np.concatenate([change_points, doc_bounds]))
    # A span whose anchor recurs may contain duplicates. Split it in two so it counts as repeated.
    recurrences = np.concatenate([*recurrences, [chunk.stop]])
    next_recurrences = recurrences.take(
        recurrences.searchsorted(splits, "right"), mode="clip"
    )
    splits = np.sort(
        np.concatenate(
            [splits, next_recurrences[run_boundaries(next_recurrences)[:-1]]]
        )
    )
    rows = np.minimum(offsets.searchsorted(splits[:-1], "right"), len(doc_ids)) - 1
    lengths = np.where(splits[:-1] < window_ends[rows], np.diff(splits), 0)
    # Periodic text has a single anchor. Cap the span length so its spans repeat and are sent once.
    split_idx, subspan_idx = expand_counts(-(-lengths // window_bytes))
    starts = splits[split_idx] + subspan_idx * window_bytes
    rows = rows[split_idx]

    spans = np.zeros(len(starts), _SPAN_DTYPE)
    spans["anchor"] = anchors[change_points.searchsorted(starts, "right") - 1]
    spans["doc_id"], spans["start"] = doc_ids[rows], starts - offsets[rows]
    spans["n_windows"] = np.minimum(splits[split_idx + 1] - starts, window_bytes)
    return spans


def _pack_by_bucket(spans: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition the spans by anchor and pack them into one row per bucket.

    If an anchor is already frequent within this batch, one span carries that flag to the anchor's
    bucket. The others don't need to be counted, so they are salted across the buckets.
    """
    order = spans["anchor"].argsort(kind="stable")
    anchors = spans["anchor"][order]
    counts = np.diff(run_boundaries(anchors))
    group_idx, salt = expand_counts(counts)
    is_frequent = counts[group_idx] > _MAX_RARE_COUNT
    buckets = splitmix64(anchors + salt * is_frequent) % n_buckets
    buckets = buckets.astype(np.min_scalar_type(n_buckets))

    bucket_order = buckets.argsort(kind="stable")
    spans = spans.take(order[bucket_order])
    spans["is_frequent"] = is_frequent[bucket_order]
    bounds = run_boundaries(buckets[bucket_order])
    packed = [bucket_spans.tobytes() for bucket_spans in np.split(spans, bounds[1:-1])]
    return pa.record_batch(
        {
            "bucket": buckets[bucket_order[bounds[:-1]]].astype(np.int64),
            "stretches": packed,
        }
    )


def _route_bucket(bucket: pa.Table) -> pa.Table:
    spans = np.frombuffer(b"".join(bucket["stretches"].to_pylist()), _SPAN_DTYPE)
    spans = spans.take(spans["anchor"].argsort())
    bounds = run_boundaries(spans["anchor"])
    run_starts, counts = bounds[:-1], np.diff(bounds)
    is_frequent = (counts > _MAX_RARE_COUNT) | np.logical_or.reduceat(
        spans["is_frequent"], run_starts
    )
    min_doc_ids = np.minimum.reduceat(spans["doc_id"], run_starts)
    routes = np.where(is_frequent, spans["anchor"][run_starts], min_doc_ids)

    is_repeated = is_frequent | (counts > 1)
    spans = spans[is_repeated.repeat(counts)]
    counts = counts * is_repeated
    return pa.table(
        {
            "doc_id": spans["doc_id"].copy(),
            "start": spans["start"].copy(),
            "n_windows": spans["n_windows"].astype(np.int32),
            "route": routes.repeat(counts),
            "is_frequent": is_frequent.repeat(counts),
        }
    )
