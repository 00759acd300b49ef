"""Deterministic shuffle into balanced shards, using a Feistel permutation of global row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from homesift.functions.sql import exprs, with_columns
from homesift.llm.arrays import splitmix64
from homesift.llm.columns import with_doc_key, restore_passthrough_columns
from homesift.operators.sequences import prepare_ordered_rows
from homesift.operators.skew import ROWS_PER_TASK, lookup_join, saved, get_setting

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible pseudo-random permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes all integers of a given even bit width. Reapplying it until the
    result is below ``size`` (cycle walking; Black and Rogaway, 2002) restricts the permutation to
    that range, in fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def positions_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._forward)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each position, where position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._backward)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _round_keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _forward(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys)

    def _backward(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys[::-1])

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return right << self._half_bits | left


def with_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows and assign them round-robin to shards whose sizes differ by at most one.

    Adds ``row_no``, the zero-based row number in ``doc_id`` order, along with the ``shard`` and
    contiguous ``slot`` derived from it by ``FeistelPermutation(n_rows, seed)``. These depend only
    on the data and the seed, not on the input's partitioning or order.

    Null IDs sort last, and ties on ID are broken by the other columns. Every duplicate row gets its
    own position, however many there are. Other columns pass through unless an output column has the
    same name. Null, empty and very long texts are handled like any other, and empty input produces
    empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = with_doc_key(docs)
    key_counts = keyed_df.groupBy("doc_key").agg(
        *exprs("count(*) AS n_rows", "0 AS corpus")
    )
    ordered = prepare_ordered_rows(key_counts, ["corpus"], ["doc_key"])
    n_rows, max_rows_per_key = (
        ordered.rows.agg(F.sum("n_rows"), F.max("n_rows")).fillna(0).first()
    )
    permutation = FeistelPermutation(n_rows, seed)
    offsets = ordered.with_running_total("end", "n_rows").rows.select(
        "doc_key", "n_rows", "end"
    )
    numbered_df = with_columns(
        _with_row_number_per_key(keyed_df, offsets, max_rows_per_key),
        row_no="end - n_rows + nth - 1",
    )

    @arrow_udf("bigint")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions_of(row_numbers.to_numpy()))

    permuted_df = numbered_df.withColumn("place", permute_udf("row_no"))
    output_exprs = {
        "shard": f"int(place % {n_shards})",
        "slot": f"place DIV {n_shards}",
    }
    return restore_passthrough_columns(
        permuted_df, docs, row_no="row_no", **output_exprs
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order.

    Large shards are range-partitioned by slot and written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_row_number_per_key(
    keyed_df: DataFrame, offsets: DataFrame, max_rows_per_key: int
) -> DataFrame:
    """Join ``offsets`` and add ``nth``, the one-based row number within each ``doc_key``.

    Hot keys with too many rows for one task, such as the key shared by all failed fetches with no
    ID or text, are numbered in slices instead of a single window partition.
    """
    non_text_columns = ", ".join(name for name in keyed_df.columns if name != "text")
    tiebreaker_expr = f"string(struct({non_text_columns}))"

    def number_with_window(df: DataFrame) -> DataFrame:
        row_number_expr = (
            f"row_number() OVER (PARTITION BY doc_key ORDER BY {tiebreaker_expr})"
        )
        return with_columns(df.join(offsets, "doc_key"), nth=row_number_expr)

    rows_per_task = get_setting(keyed_df, ROWS_PER_TASK)
    if max_rows_per_key <= rows_per_task:
        return number_with_window(keyed_df)
    flagged_df = lookup_join(
        keyed_df, offsets.filter(f"n_rows > {rows_per_task}"), ["doc_key"], "left"
    )
    hot_df = flagged_df.filter("n_rows IS NOT NULL")
    hot_df = saved(
        with_columns(hot_df, rest=tiebreaker_expr, copy="monotonically_increasing_id()")
    )
    hot_df = (
        prepare_ordered_rows(hot_df, ["doc_key"], ["rest", "copy"])
        .with_running_count("nth")
        .rows
    )
    non_hot_df = flagged_df.filter("n_rows IS NULL").select(*keyed_df.columns)
    return number_with_window(non_hot_df).unionByName(hot_df.drop("rest", "copy"))
