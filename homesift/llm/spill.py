"""Arrays and a priority queue that spill from task memory to the executor's local disk.

Spill files are anonymous temporary files in Spark's local directory. They are deleted when the
task ends and recreated if it is retried.
"""

import os
import tempfile
from collections import Counter
from collections.abc import Iterable
from itertools import chain
from typing import BinaryIO, Self

import numpy as np
from numpy.typing import DTypeLike

EMPTY = -1
_ENTRY_BYTES = 16


def create_spill_file() -> BinaryIO:
    """Create a temporary file that exists for as long as it is open or memory-mapped."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def memory_map_array(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    """Memory-map a spill file as an array that stays valid after the file is closed."""
    file.flush()
    if not file.seek(0, os.SEEK_END):
        return np.zeros(0, dtype)
    return np.memmap(file, dtype, "r+").view(np.ndarray)


def zeros(length: int, dtype: DTypeLike, spill_threshold: int) -> np.ndarray:
    """Return a zero-filled array, backed by disk if it is longer than ``spill_threshold``."""
    if length <= spill_threshold:
        return np.zeros(length, dtype)
    with create_spill_file() as file:
        file.truncate(length * np.dtype(dtype).itemsize)
        return memory_map_array(file, dtype)


def joined(
    chunks: Iterable[np.ndarray], dtype: DTypeLike, spill_threshold: int
) -> np.ndarray:
    """Concatenate chunks, spilling to disk if the result is longer than ``spill_threshold``."""
    chunks = iter(chunks)
    buffered = [np.zeros(0, dtype)]
    length = 0
    while length <= spill_threshold:
        if (chunk := next(chunks, None)) is None:
            return np.concatenate(buffered)
        buffered.append(chunk.astype(dtype))
        length += len(chunk)
    with create_spill_file() as file:
        for chunk in chain(buffered, chunks):
            file.write(np.ascontiguousarray(chunk, dtype))
        return memory_map_array(file, dtype)


class SpillQueue:
    """A monotone priority queue of non-negative values with unique integer keys.

    Implemented as a two-level radix heap. Only the front page is held in memory, ordered by key.
    Entries for later pages are buffered, then appended to each page's region of a single spill
    file. Each entry is therefore written and read at most once, in bulk.
    """

    def __init__(self, page_size: int) -> None:
        self._page = np.full(page_size, EMPTY, np.int64)
        self._first_key = 0
        self._buffer: list[np.ndarray] = []
        self._n_buffered = 0
        self._n_spilled: Counter[int] = Counter()
        self._file = create_spill_file()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add entries. Their keys must not precede the current front of the queue."""
        is_overflow = keys >= self._first_key + len(self._page)
        if is_overflow.any():
            overflow_idx = is_overflow.nonzero()[0]
            in_page_idx = (~is_overflow).nonzero()[0]
            self._buffer.append(np.array([keys[overflow_idx], values[overflow_idx]]))
            self._n_buffered += len(overflow_idx)
            keys = keys[in_page_idx]
            values = values[in_page_idx]
        self._page[keys - self._first_key] = values
        if self._n_buffered >= len(self._page):
            self._spill()

    def front(self, key: int) -> np.ndarray:
        """Advance to ``key`` and return the rest of its page, with ``EMPTY`` for missing keys."""
        page_no, offset = divmod(key, len(self._page))
        if key - offset != self._first_key:
            self._spill()
            self._first_key = key - offset
            self._file.seek(self._first_key * _ENTRY_BYTES)
            page_bytes = self._file.read(self._n_spilled.pop(page_no, 0) * _ENTRY_BYTES)
            keys, values = np.frombuffer(page_bytes, np.int64).reshape(-1, 2).T
            self._page.fill(EMPTY)
            self._page[keys - self._first_key] = values
        return self._page[offset:]

    def _spill(self) -> None:
        if not self._buffer:
            return
        entries = np.concatenate(self._buffer, axis=1)
        self._buffer, self._n_buffered = [], 0
        page_nos = entries[0] // len(self._page)
        # Downcast first, because NumPy uses radix sort for narrow integer types.
        sort_order = page_nos.astype(np.min_scalar_type(page_nos.max())).argsort(
            kind="stable"
        )
        entries = np.ascontiguousarray(entries.take(sort_order, axis=1).T)
        page_counts = np.bincount(page_nos)
        for page_no, page_entries in enumerate(
            np.split(entries, page_counts.cumsum()[:-1])
        ):
            if len(page_entries):
                entry_offset = page_no * len(self._page) + self._n_spilled[page_no]
                self._file.seek(entry_offset * _ENTRY_BYTES)
                self._file.write(page_entries)
                self._n_spilled[page_no] += len(page_entries)
