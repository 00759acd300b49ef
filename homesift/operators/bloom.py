"""A Bloom filter that is a table, so it is built by one aggregation and probed by one join.

It is of the split-block kind (Putze, Sanders and Singler, 2007): a key's hash picks one row, and
one bit in each of that row's words.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns

# At this load a filter takes 2.25 bytes per key, and passes one in a thousand of the other keys.
KEYS_PER_BLOCK = 32
# At this one it passes a third of them.
MAX_USEFUL_KEYS_PER_BLOCK = 128

_BIT_MASK_EXPRS = {
    f"word_{n}": f"shiftleft(1L, int(shiftright(xxhash64(key_hash), {6 * n}) & 63))"
    for n in range(8)
}
SCHEMA = dict.fromkeys(["block", *_BIT_MASK_EXPRS], "bigint")
BYTES_PER_BLOCK = 8 * len(SCHEMA)
# Holds for a hashed row joined to its block, unless its key is certainly not in the filter.
MIGHT_CONTAIN = " AND ".join(
    f"({word} & {bit}) != 0" for word, bit in _BIT_MASK_EXPRS.items()
)


def with_key_hash(rows: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Add ``key_hash`` and the ``block`` that it picks."""
    rows = with_columns(rows, key_hash=f"xxhash64({', '.join(keys)})")
    # A join would test a key that may be null in a filter of its own, hashing every row twice.
    return with_columns(rows, block=f"coalesce(pmod(key_hash, {n_blocks}), 0)")


def build_filter(
    rows: DataFrame, keys: Sequence[str], n_blocks: int, *groups: str
) -> DataFrame:
    """The filter of the keys in ``rows``: at most ``n_blocks`` rows, each with its ``block``.

    With ``groups``, which are expressions of ``key_hash``, each group gets a filter of its own.
    """
    return build_filter_from_hashes(
        with_key_hash(rows.select(*keys), keys, n_blocks), *groups
    )


def build_filter_from_hashes(hashes: DataFrame, *groups: str) -> DataFrame:
    """The filter of rows that have a ``key_hash`` and a ``block`` already."""
    words = exprs(
        *(f"bit_or({bit}) AS {word}" for word, bit in _BIT_MASK_EXPRS.items())
    )
    return hashes.groupBy("block", *exprs(*groups)).agg(*words)


def probe_filter(
    rows: DataFrame, keys: Sequence[str], blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """The rows whose key may be in a filter that is small enough to broadcast."""
    joined = with_key_hash(rows, keys, n_blocks).join(blocks.hint("broadcast"), "block")
    return joined.filter(MIGHT_CONTAIN).drop("key_hash", *blocks.columns)
