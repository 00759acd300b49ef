"""Blocked Bloom filter over the URL ledger that identifies definitely new URLs (about 3 bytes per URL).

The filter is stored as a table of small blocks, so it is built and probed in parallel, never has to
fit on one machine, and lets a fetcher load only the blocks it needs.
"""

from pyspark.sql import DataFrame

from homesift.functions.sql import with_columns
from homesift.operators import bloom
from homesift.operators.skew import lookup_join

_BYTES_PER_URL = 3


def build_seen_filter(seen_urls: DataFrame) -> DataFrame:
    """Build a Bloom filter from ``seen_urls``, which may contain duplicates."""
    n_urls = seen_urls.selectExpr("hll_sketch_estimate(hll_sketch_agg(url))").first()[0]
    n_blocks = n_urls * _BYTES_PER_URL // bloom.BYTES_PER_BLOCK + 1
    return with_columns(
        bloom.build_filter(seen_urls, ["url"], n_blocks), n_blocks=f"{n_blocks}L"
    )


def probe_seen_filter(urls: DataFrame, seen_filter: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with a ``maybe_seen`` flag, which has no false negatives."""
    first_block = seen_filter.select("n_blocks").first()
    n_blocks = first_block.n_blocks if first_block else 1
    hashed_urls = bloom.with_key_hash(urls.select("url").distinct(), ["url"], n_blocks)
    joined = lookup_join(hashed_urls, seen_filter, ["block"], "left")
    return joined.selectExpr(
        "url", f"coalesce({bloom.MIGHT_CONTAIN}, false) AS maybe_seen"
    )
