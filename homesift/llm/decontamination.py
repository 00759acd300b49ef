"""Detect benchmark contamination in a corpus with a Wu-Manber search over full document texts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from homesift.llm.arrays import (
    sizes_to_offsets,
    expand_counts,
    iter_weighted_slices,
    iter_word_batches,
)
from homesift.llm.columns import (
    TEXT_BYTES,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from homesift.llm.shared_files import Stored
from homesift.llm.wu_manber import PatternSet
from homesift.session import new_work_path
from homesift.sources.files import HadoopFileSystem

_SPACE = ord(" ")
# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_SEARCH_BATCH_SIZE = 1 << 20
# Each task caches the search tables of this many blocks and reloads the rest for every batch.
_MAX_CACHED_BLOCKS = 8


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with the words that match an n-gram window of a ``benchmark`` item.

    A window is ``window_words`` consecutive words of an item's ``text``, or the whole item if it is
    shorter. Matching ignores ASCII case and treats ASCII punctuation as whitespace. Adds the columns
    ``n_words``, ``hit_words`` (zero-based positions of the matched words) and ``item_ids`` (ids of
    the matched items, as sorted strings).

    The corpus is scanned once and is neither shuffled nor persisted. For a benchmark of up to
    ``block_bytes``, the search tables are shipped in the task closure. A larger one is partitioned
    into blocks of about that size, whose tables are built on executors and distributed through the
    shared directory.

    Null document or item text has no words, and text is never truncated. Items that share an id
    count as one. An item with a null id still matches words but is omitted from ``item_ids``. Each
    row is evaluated on its text alone, and other columns pass through unless a result column has
    the same name. An empty corpus gives no rows, and an empty benchmark gives no hits.
    """
    searched_df = _search_documents(docs, benchmark, window_words, block_bytes)
    item_ids_expr = "sort_array(array_distinct(array_compact(found.item_ids)))"
    word_exprs = {"n_words": "found.n_words", "hit_words": "found.hit_words"}
    return restore_passthrough_columns(
        searched_df, docs, **word_exprs, item_ids=item_ids_expr
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop the rows in which ``with_benchmark_hits`` finds a match, keeping the input schema."""
    searched_df = _search_documents(docs, benchmark, window_words, block_bytes)
    return restore_passthrough_columns(
        searched_df.filter("size(found.hit_words) = 0"), docs
    )


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    loaders = _build_block_loaders(benchmark, window_words, block_bytes)

    @arrow_udf("n_words bigint, hit_words array<int>, item_ids array<string>")
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_blocks = [load() for load in loaders[:_MAX_CACHED_BLOCKS]]
        for texts in batches:
            slices = iter_weighted_slices(
                pc.binary_length(texts).to_numpy() + 3, _SEARCH_BATCH_SIZE
            )
            searches = [
                _SearchState(texts[row_slice].to_pylist()) for row_slice in slices
            ]
            for windows in chain(
                cached_blocks, (load() for load in loaders[_MAX_CACHED_BLOCKS:])
            ):
                for search in searches:
                    search.look_for(windows)
            yield pa.concat_arrays([search.result() for search in searches])

    return alias_passthrough_columns(docs, "text").withColumn(
        "found", find_hits(expr(TEXT_BYTES))
    )


def _build_block_loaders(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> list[Callable[[], "_Windows"]]:
    """Return one function per benchmark block that loads its search tables inside a task."""
    items_df = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", f"{TEXT_BYTES} AS bytes"
    )
    n_blocks = ceil(
        (items_df.selectExpr("sum(length(bytes) + 32)").first()[0] or 1) / block_bytes
    )
    if n_blocks == 1:
        windows = _Windows(items_df.distinct().toArrow(), window_words)
        return [lambda: windows]

    work_dir = new_work_path(benchmark.sparkSession, "search-tables")
    HadoopFileSystem(benchmark.sparkSession, work_dir).make_folder(work_dir)

    def build_search_tables(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [Stored.of(_Windows(block, window_words), work_dir)._asdict()]
        )

    block_id = expr(f"int(pmod(xxhash64(item_id, bytes), {n_blocks}))")
    blocks_df = (
        items_df.distinct()
        .withColumn("block", block_id)
        .repartitionById(n_blocks, "block")
    )
    schema = "path string, pickled binary, array_bytes array<bigint>"
    stored_df = blocks_df.groupBy("block").applyInArrow(build_search_tables, schema)
    return [Stored(*block).loaded for block in stored_df.collect()]


class _TokenizedTexts:
    """Normalised texts in one buffer, with a space before each word and after each text's last.

    A word is identified by the index in ``spaces`` of the space that precedes it.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        lines = [self._line(text) for text in texts]
        self.data = b"".join(lines)
        self.spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == _SPACE)
        self.first_word = self.spaces.searchsorted(
            sizes_to_offsets([len(line) for line in lines])
        )
        self.n_words = np.diff(self.first_word) - 1

    @staticmethod
    def _line(text: bytes) -> bytes:
        return b" ".join(
            [
                b"",
                *map(
                    b" ".join, iter_word_batches(text.translate(_NORMALIZATION_TABLE))
                ),
                b"\n",
            ]
        )


class _Windows:
    """The n-gram windows of a benchmark block, padded with spaces so only whole words match."""

    def __init__(self, block: pa.Table, size: int) -> None:
        items = _TokenizedTexts(block["bytes"].to_pylist())
        sizes = np.minimum(items.n_words, size)
        self.item_ids = pa.array(block["item_id"].to_pylist(), pa.string())
        self._items, word_offsets = expand_counts(
            np.where(sizes, items.n_words - sizes + 1, 0)
        )
        self._sizes = sizes[self._items]
        start_words = items.first_word[self._items] + word_offsets
        starts = items.spaces[start_words]
        ends = items.spaces[start_words + self._sizes] + 1
        self._patterns = PatternSet(items.data, starts, ends - starts)

    def occurrences(
        self, text: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (byte offset, word count, item index) for windows found in ``text``."""
        for positions, windows in self._patterns.search(text):
            yield positions, self._sizes[windows], self._items[windows]


class _SearchState:
    """Accumulates matches for a batch of texts across benchmark blocks."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._docs = _TokenizedTexts(texts)
        self._is_hit = np.zeros(len(self._docs.spaces), bool)
        self._rows, self._item_ids = [], []

    def look_for(self, windows: _Windows) -> None:
        """Flag the words matched by ``windows`` and record the matched items for each text."""
        docs = self._docs
        n_items = max(len(windows.item_ids), 1)
        pair_keys = np.zeros(0, np.int64)
        for positions, sizes, items in windows.occurrences(docs.data):
            start_words = docs.spaces.searchsorted(positions)
            match_idx, word_offsets = expand_counts(sizes)
            self._is_hit[start_words[match_idx] + word_offsets] = True
            rows = docs.first_word.searchsorted(start_words, "right") - 1
            pair_keys = np.union1d(pair_keys, rows * n_items + items)
        self._rows.append(pair_keys // n_items)
        self._item_ids.append(windows.item_ids.take(pair_keys % n_items))

    def result(self) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item ids."""
        docs = self._docs
        hits = self._is_hit.nonzero()[0]
        rows = np.concatenate(self._rows)
        hit_offsets = hits.searchsorted(docs.first_word)
        hit_words = hits - docs.first_word[:-1].repeat(np.diff(hit_offsets))
        item_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(docs.n_words)))
        item_ids = pa.concat_arrays(self._item_ids).take(rows.argsort())
        fields = {
            "n_words": pa.array(docs.n_words),
            "hit_words": pa.ListArray.from_arrays(
                hit_offsets, hit_words.astype(np.int32)
            ),
            "item_ids": pa.ListArray.from_arrays(item_offsets, item_ids),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
