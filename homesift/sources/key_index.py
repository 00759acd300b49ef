"""Bucketed table layout with Bloom filters, for file pruning in batch key lookups.

A large folder is bucketed by the leading bits of the key hash, with one sorted file per bucket.
Its Bloom filter selects a block by a longer hash prefix, so every block belongs to one bucket.

    <folder>/bucket=5/part-*.parquet
    <folder>/_filter/blocks/part-*.parquet

A lookup thus reads one file for a stored key, and almost always none for an absent key. All folders
and large batches are partitioned on the same hash ranges, so a stored key is never shuffled for a
batch that lacks it. A folder whose keys fit in one task is a single file without a filter.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from homesift.functions.sql import quote, with_columns
from homesift.operators import bloom
from homesift.operators.skew import (
    BROADCAST_BYTES,
    KEY_HASH,
    ROWS_PER_TASK,
    MaterializedFrame,
    get_setting,
)
from homesift.sources.files import HadoopFileSystem
from homesift.sources.tables import read_table

_BLOOM_FILTER_SCHEMA = {"folder": "string", "bucket": "int", **bloom.SCHEMA}
_PROBE_BYTES = 48


def write_indexed(
    df: DataFrame, keys: Sequence[str], path: str, n_rows: int
) -> int | None:
    """Write an indexed folder of at most ``n_rows`` rows, which must be cheap to compute.

    Assumes no hot keys. Returns the number of bits that select a Bloom filter block, or ``None``
    if the folder has no filter.
    """
    df = df.withColumn(KEY_HASH, xxhash64(*keys))
    bucket_bits = _ceil_log2(n_rows / get_setting(df, ROWS_PER_TASK))
    if not bucket_bits:
        df.coalesce(1).sortWithinPartitions(KEY_HASH).write.parquet(path)
        return None

    df = with_columns(
        df, bucket=f"int(shiftrightunsigned({KEY_HASH}, {64 - bucket_bits}))"
    )
    df = df.repartitionById(1 << bucket_bits, "bucket").sortWithinPartitions(
        "bucket", KEY_HASH
    )
    df.write.partitionBy("bucket").parquet(path)

    block_bits = max(_ceil_log2(n_rows / bloom.KEYS_PER_BLOCK), bucket_bits)
    _build_bloom_filter(df.sparkSession, path, block_bits).write.parquet(
        _bloom_filter_path(path)
    )
    return block_bits


def is_bloom_filter_valid(spark: SparkSession, path: str, block_bits: int) -> bool:
    """Return whether a folder's filter has every expected block, ruling out false negatives."""
    if not HadoopFileSystem(spark, path).exists(_bloom_filter_path(path)):
        return False
    stored_blocks = read_table(spark, _BLOOM_FILTER_SCHEMA, _bloom_filter_path(path))
    return (
        _build_bloom_filter(spark, path, block_bits)
        .select(*_BLOOM_FILTER_SCHEMA)
        .subtract(stored_blocks)
        .isEmpty()
    )


def prune_paths(
    block_bits: Mapping[str, int | None], batch: MaterializedFrame, keys: Sequence[str]
) -> list[str]:
    """Return the folder or bucket paths that may contain a key from ``batch``.

    Pruning is skipped if the batch is too large to broadcast, as it would match nearly all buckets.
    Only bucket IDs are collected to the driver, which lists the files of any scan anyway.
    """
    indexed_paths = {_basename(path): path for path, bits in block_bits.items() if bits}
    bit_widths = sorted({block_bits[path] for path in indexed_paths.values()})
    n_probe_bytes = batch.n_rows * len(bit_widths) * _PROBE_BYTES
    if not indexed_paths or n_probe_bytes > get_setting(batch.rows, BROADCAST_BYTES):
        return list(block_bits)

    probes = batch.rows.select(xxhash64(*keys).alias("key_hash"))
    probes = with_columns(
        probes, block=f"explode(array({', '.join(map(_block_id_expr, bit_widths))}))"
    )
    blocks = read_table(
        probes.sparkSession,
        _BLOOM_FILTER_SCHEMA,
        *map(_bloom_filter_path, indexed_paths.values()),
    )
    hits = blocks.join(broadcast(probes), "block").filter(bloom.MIGHT_CONTAIN)
    buckets = hits.select("folder", "bucket").distinct().collect()
    unindexed_paths = [path for path, bits in block_bits.items() if not bits]
    return [
        *unindexed_paths,
        *(f"{indexed_paths[name]}/bucket={bucket}" for name, bucket in buckets),
    ]


def _build_bloom_filter(spark: SparkSession, path: str, block_bits: int) -> DataFrame:
    hashes = read_table(spark, {KEY_HASH: "bigint", "bucket": "int"}, path)
    hashes = with_columns(
        hashes.toDF("key_hash", "bucket"), block=_block_id_expr(block_bits)
    )
    return with_columns(
        bloom.build_filter_from_hashes(hashes, "bucket"), folder=quote(_basename(path))
    )


def _block_id_expr(bits: int) -> str:
    """Prefix the leading bits of ``key_hash`` with a 1, so IDs are unique across filter sizes."""
    return f"{1 << bits}L | shiftrightunsigned(key_hash, {64 - bits})"


def _ceil_log2(count: float) -> int:
    return max(ceil(count) - 1, 0).bit_length()


def _bloom_filter_path(folder: str) -> str:
    return f"{folder}/_filter/blocks"


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
