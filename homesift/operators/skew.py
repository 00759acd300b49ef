"""Joins and per-key ranking that stay balanced under data skew.

Two session settings tune them: ``spark.homesift.broadcastBytes``, the maximum size of a broadcast
table, and ``spark.homesift.rowsPerTask``, the row count above which a key is considered hot.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from homesift.functions.sql import exprs, with_columns
from homesift.operators import bloom
from homesift.session import ensure_checkpoint_dir

BROADCAST_BYTES = "spark.homesift.broadcastBytes"
ROWS_PER_TASK = "spark.homesift.rowsPerTask"
_DEFAULTS = {BROADCAST_BYTES: 64 * 1024 * 1024, ROWS_PER_TASK: 500_000}

# Hot keys are broadcast as hash buckets, which bounds the table size regardless of key count.
_KEY_BUCKETS = 1 << 20
_ROW_OVERHEAD_BYTES = 32

# Optional column that stores the ``xxhash64`` of a table's lookup key.
KEY_HASH = "_key_hash"

JoinType = Literal["inner", "left", "left_semi"]


class MaterializedFrame(NamedTuple):
    """A checkpointed DataFrame and its statistics."""

    rows: DataFrame
    n_rows: int
    fits_broadcast: bool
    # The (min, max) of selected integer columns; both are None if a column has no values.
    ranges: Mapping[str, tuple[int | None, int | None]] = {}
    # The results of any additional requested aggregates.
    figures: Sequence[Any] = ()

    @property
    def span(self) -> str:
        """A range predicate that all rows satisfy, used for file skipping on a joined table."""
        conditions = (
            "false" if low is None else f"{column} BETWEEN {low} AND {high}"
            for column, (low, high) in self.ranges.items()
        )
        return " AND ".join(conditions) or "true"


# A large table, or a function that reads only the table's files that may match a batch.
HistorySource = DataFrame | Callable[[MaterializedFrame], DataFrame]


def get_setting(rows: DataFrame, name: str) -> int:
    """Read ``BROADCAST_BYTES`` or ``ROWS_PER_TASK`` from the session config of ``rows``."""
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def saved(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return _reset_inflated_size_estimate(rows.checkpoint())


def checkpoint_with_aggregates(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``rows`` and compute bounded-size ``aggregates`` over them in the same pass."""
    observation = Observation()
    metrics = exprs(
        *(f"{aggregate} AS figure_{n}" for n, aggregate in enumerate(aggregates))
    )
    return saved(rows.observe(observation, *metrics)), list(observation.get.values())


def materialize_with_stats(
    rows: DataFrame,
    span_of: str | None = None,
    figures: Sequence[str] = (),
    broadcast_columns: Sequence[str] | None = None,
) -> MaterializedFrame:
    """Checkpoint ``rows``, count them and estimate their broadcast size.

    ``span_of`` names an integer column, such as the crawl id, whose min and max are also recorded.
    """
    fields = [rows.schema[name] for name in broadcast_columns or rows.columns]
    row_size = " + ".join([str(_ROW_OVERHEAD_BYTES), *map(_field_size_expr, fields)])
    range_aggs = (f"{agg}({span_of or 0})" for agg in ("min", "max"))
    rows, (n_rows, n_bytes, low, high, *extra_stats) = checkpoint_with_aggregates(
        rows, "count(*)", f"coalesce(sum({row_size}), 0)", *range_aggs, *figures
    )
    ranges = {span_of: (low, high)} if span_of else {}
    return MaterializedFrame(
        rows, n_rows, n_bytes <= get_setting(rows, BROADCAST_BYTES), ranges, extra_stats
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles only its own first row for each key."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark optimizes the filter into a per-key limit both before and after the shuffle.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").filter(
        f"{rank} <= {n}"
    )


class HotKeys:
    """Detects keys with too many ``rows`` for one task, weighting each row by ``weight``."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_task: int | None = None,
        weight: str = "1",
    ) -> None:
        self._types = {key: rows.schema[key].dataType for key in keys}
        limit = rows_per_task or get_setting(rows, ROWS_PER_TASK)
        task_counts = rows.groupBy(*keys).agg(
            expr(f"int(ceil(sum({weight}) / {limit})) AS _n_tasks")
        )
        hot_keys = self._with_cell(task_counts.filter("_n_tasks > 1"))
        self._cells = broadcast(
            hot_keys.groupBy("_cell").agg(expr("max(_n_tasks) AS _n_tasks"))
        )

    def with_task_counts(self, rows: DataFrame) -> DataFrame:
        """Add ``_n_tasks``, an upper bound on the number of tasks that the row's key needs.

        It is 1 for an ordinary key, unless the key shares a hash bucket with a hot key.
        """
        joined = self._with_cell(rows).join(self._cells, "_cell", "left").drop("_cell")
        return with_columns(joined, _n_tasks="coalesce(_n_tasks, 1)")

    def _with_cell(self, rows: DataFrame) -> DataFrame:
        # Equal values must have the same type to produce the same hash.
        keys = (col(key).try_cast(data_type) for key, data_type in self._types.items())
        return rows.withColumn("_cell", pmod(xxhash64(*keys), lit(_KEY_BUCKETS)))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    spread_by: str = "spark_partition_id()",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` across several tasks.

    Only rows of ``other`` with a hot key are replicated, once per task. By default the salt comes
    from the input partition id, so a key is only as well distributed as it is in the input.
    """
    hot_keys = HotKeys(rows, keys, rows_per_task)

    def add_salt(side: DataFrame, salt: str) -> DataFrame:
        return with_columns(hot_keys.with_task_counts(side), _salt=salt).drop(
            "_n_tasks"
        )

    salted = add_salt(rows, f"int(pmod(xxhash64({spread_by}), _n_tasks))")
    replicated = add_salt(other, "explode(sequence(0, _n_tasks - 1))")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with unique keys: broadcast it if small, else use a salted join."""
    if not isinstance(table, MaterializedFrame):
        table = materialize_with_stats(table)
    drops_unmatched = how != "left"
    if table.fits_broadcast:
        rows = rows.filter(table.span) if drops_unmatched else rows
        return rows.join(broadcast(table.rows), list(keys), how)
    rows = prefilter_history(rows, table, keys) if drops_unmatched else rows
    return salted_join(rows, table.rows, keys, how)


def prefilter_history(
    history: DataFrame, batch: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key appears in ``batch``.

    Filtering at the scan keeps the subsequent exact join from shuffling years of history for a
    daily batch. A batch that is too large to broadcast is represented by a Bloom filter within the
    same size limit, which by default supports up to 80 million rows.
    """
    history = history.filter(batch.span)
    if batch.fits_broadcast:
        return history.join(
            broadcast(batch.rows.select(*keys)), list(keys), "left_semi"
        )
    max_blocks = _max_bloom_filter_blocks(history)
    if batch.n_rows >= max_blocks * bloom.MAX_USEFUL_KEYS_PER_BLOCK:
        return history
    n_blocks = min(batch.n_rows // bloom.KEYS_PER_BLOCK + 1, max_blocks)
    blocks = bloom.build_filter(
        _cast_keys_to_match(history, batch, keys), keys, n_blocks
    )
    return bloom.probe_filter(history, keys, blocks, n_blocks)


def get_candidate_keys(
    history: HistorySource, batch: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` of ``history`` rows matching ``batch``, possibly with false positives.

    Unlike ``prefilter_history``, this filters the history for a batch of any size. A batch too
    large for one Bloom filter is split into key hash ranges, each with its own filter. A history
    that is sorted by a stored ``KEY_HASH`` is still read only once in total.
    """
    history = history(batch) if callable(history) else history
    n_blocks = _max_bloom_filter_blocks(history)
    n_chunks = (
        ceil(batch.n_rows / (2 * bloom.KEYS_PER_BLOCK * n_blocks))
        if n_blocks > 0
        else 1
    )
    if batch.fits_broadcast or n_chunks <= 1:
        return prefilter_history(history.select(*keys), batch, keys)

    range_size = 2**64 // n_chunks + 1
    chunk_expr = (
        f"int((CAST(key_hash AS decimal(20)) + {2**63}) DIV {range_size}) AS part"
    )
    filters = saved(
        bloom.build_filter(
            _cast_keys_to_match(history, batch, keys), keys, n_blocks, chunk_expr
        )
    )
    key_hash = (
        KEY_HASH if KEY_HASH in history.columns else f"xxhash64({', '.join(keys)})"
    )
    chunks = []
    for index, low in enumerate(range(-(2**63), 2**63, range_size)):
        is_in_range = (
            f"{key_hash} BETWEEN {low}L AND {min(low + range_size, 2**63) - 1}L"
        )
        rows = history.filter(batch.span).filter(is_in_range).select(*keys)
        blocks = filters.filter(f"part = {index}").drop("part")
        # Checkpoint sequentially so that executors never hold more than one filter.
        chunks.append(saved(bloom.probe_filter(rows, keys, blocks, n_blocks)))
    return reduce(DataFrame.union, chunks)


def get_distinct_candidate_keys(
    history: HistorySource, batch: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``history`` that may also appear in ``batch``."""
    return get_candidate_keys(history, batch, keys).distinct()


def anti_join_history(
    batch: MaterializedFrame, history: HistorySource, keys: Sequence[str]
) -> DataFrame:
    """Return ``batch`` rows whose key is not in ``history``. Assumes few batch rows per key."""
    return batch.rows.join(
        get_distinct_candidate_keys(history, batch, keys), list(keys), "left_anti"
    )


def _reset_inflated_size_estimate(rows: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate if it is unrealistically large.

    A checkpoint inherits its plan's estimate, and each join multiplies two estimates. In a loop
    the number of digits grows exponentially, until the driver takes minutes to compute one.
    """
    spark = rows.sparkSession
    plan = rows._jdf.queryExecution()
    if plan.analyzed().stats().sizeInBytes() < 2**63:
        return rows
    new_jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.toRdd(), rows._jdf.schema(), False
    )
    return DataFrame(new_jdf, spark)


def _max_bloom_filter_blocks(rows: DataFrame) -> int:
    """Return the maximum number of Bloom filter blocks that fit the broadcast limit."""
    return get_setting(rows, BROADCAST_BYTES) // (
        bloom.BYTES_PER_BLOCK + _ROW_OVERHEAD_BYTES
    )


def _cast_keys_to_match(
    history: DataFrame, batch: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the batch's keys to the types in ``history``, so equal values produce the same hash."""
    return batch.rows.select(
        *(col(key).cast(history.schema[key].dataType) for key in keys)
    )


def _field_size_expr(field: StructField) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"8L + coalesce(octet_length(to_json({name})), 0)"
    return "8L"
