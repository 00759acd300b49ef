"""NumPy and Arrow helpers shared by the operators' executor-side code."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_WHITE_SPACE = re.compile(rb"\s")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each value using one step of SplitMix64."""
    values = values.astype(np.uint64) + GOLDEN_RATIO
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive items to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair ``(i, k)`` with ``0 <= k < counts[i]``, in order, as two arrays."""
    group_idx = np.arange(len(counts)).repeat(counts)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(counts)[group_idx]


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` items."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``.

    An item that exceeds the limit gets a slice of its own.
    """
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding at the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_word_batches(text: bytes, batch_bytes: int = 1 << 18) -> Iterator[list[bytes]]:
    """Split ``text`` on ASCII whitespace and yield the words in non-empty, bounded-size batches."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + batch_bytes)
        stop = separator.start() if separator else len(text)
        if words := text[start:stop].split():
            yield words
        start = stop
