"""Tiled search over arbitrarily large tables and query sets, with bounded task sizes.

The table is split into shards and the queries into blocks. A *tile* is one (shard, block) pair: its
task indexes the shard and returns only the top rows for each query. Rows are partitioned by
position rather than content, so there are no hot keys. No data is collected to the driver.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from homesift.functions.sql import with_columns
from homesift.llm.arrays import run_boundaries

# Small tables are split further to use all cores, but only down to this many rows per shard.
_MIN_SHARD_ROWS = 1024


class TileInput(NamedTuple):
    """A materialized DataFrame, its row count, and how many splits are needed to fit in a task."""

    rows: DataFrame
    n_rows: int
    n_pieces: int


def search_in_tiles(
    table: TileInput,
    queries: TileInput,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Union the results of ``search_fn(shard, block)`` for all tiles. Either input may be empty."""
    spark = table.rows.sparkSession
    n_blocks = max(queries.n_pieces, 1)
    target_shards = ceil(spark.sparkContext.defaultParallelism / n_blocks)
    n_shards = max(
        table.n_pieces, min(target_shards, table.n_rows // _MIN_SHARD_ROWS), 1
    )
    n_tasks = min(
        n_shards * n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def assign_tiles(side: TileInput, is_query: bool) -> DataFrame:
        n_splits, n_replicas = (
            (n_blocks, n_shards) if is_query else (n_shards, n_blocks)
        )
        shard_col, block_col = ("other", "own") if is_query else ("own", "other")
        split_expr = f"pmod(xxhash64(monotonically_increasing_id()), {n_splits})"
        df = with_columns(side.rows, own=split_expr)
        df = with_columns(df, other=f"explode(sequence(0L, {n_replicas - 1}L))")
        df = with_columns(
            df, tile=f"{block_col} * {n_shards} + {shard_col}", is_query=str(is_query)
        )
        return with_columns(df, task=f"int(tile % {n_tasks})").drop("own", "other")

    table_columns = table.rows.columns
    query_columns = queries.rows.columns

    def search_tile(tile: pa.Table) -> pa.Table:
        shard = tile.select(table_columns).filter(pc.invert(tile["is_query"]))
        return search_fn(shard, tile.select(query_columns).filter(tile["is_query"]))

    tiles = assign_tiles(table, False).unionByName(
        assign_tiles(queries, True), allowMissingColumns=True
    )
    by_tile = tiles.repartitionById(n_tasks, "task").groupBy("task", "tile")
    return by_tile.applyInArrow(search_tile, schema)


class TopKAccumulator:
    """Track the ``k`` highest-scoring rows for each query, breaking ties by lowest row index.

    Only rows with a score above ``floor`` are retained.
    """

    def __init__(self, n_queries: int, k: int, floor: float) -> None:
        self._scores = np.full((n_queries, k), floor)
        self._rows = np.full((n_queries, k), -1)

    def may_enter(
        self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank their query's current k-th result."""
        kth_scores = self._scores[queries, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            rows < self._rows[queries, -1]
        )

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k with scored (query, row) pairs. No pair may have been offered before."""
        candidates = self.may_enter(queries, rows, scores).nonzero()[0]
        updated_queries = np.unique(queries[candidates])
        k = self._rows.shape[1]
        queries = np.concatenate([updated_queries.repeat(k), queries[candidates]])
        rows = np.concatenate([self._rows[updated_queries].ravel(), rows[candidates]])
        scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[candidates]]
        )
        order = np.lexsort((rows, -scores, queries))
        top_k = order[run_boundaries(queries[order])[:-1, None] + np.arange(k)]
        self._rows[updated_queries], self._scores[updated_queries] = (
            rows[top_k],
            scores[top_k],
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of the current top-k results."""
        is_filled = self._rows >= 0
        return is_filled.nonzero()[0], self._rows[is_filled], self._scores[is_filled]
