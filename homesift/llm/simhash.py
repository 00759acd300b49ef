"""SimHash near-duplicate detection, using meet-in-the-middle Hamming ball hashing."""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from homesift.functions.sql import collection_literal, with_columns
from homesift.llm.arrays import iter_word_batches
from homesift.llm.columns import (
    TEXT_BYTES,
    filter_with_late_materialization,
    join_on_doc_key,
    with_doc_key,
    restore_passthrough_columns,
)
from homesift.operators.components import with_components
from homesift.operators.skew import first_per_key, salted_join, saved

_SEED = 42


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. A text with no words has fingerprint 0.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for batch in iter_word_batches(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + batch
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs ``a``, ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Each fingerprint emits every variant within Hamming distance ``ceil(max_distance / 2)``, so any
    two matching fingerprints share a variant. Within a variant, each fingerprint is paired only
    with the one nearest to that variant. At a matching pair's midpoint, the nearest is at most
    ``floor(max_distance / 2)`` bits away, so it matches all the others. The output therefore has
    the same connected components as the full set of matching pairs, while growing only linearly
    with the number of fingerprints. No variant can become a hot key, because its row count is
    bounded by the number of variants per fingerprint.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_bits)
    ]
    flip_masks = collection_literal(
        np.array(flip_masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
    )
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode({flip_masks}) AS flip"
    ).selectExpr("fingerprint ^ flip AS variant", "flip")
    window_spec = "PARTITION BY variant ORDER BY bit_count(flip), flip"
    nearest_expr = f"first(flip) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        with_columns(variants, nearest=nearest_expr)
        .filter("flip != nearest")
        .selectExpr("variant ^ flip AS one", "variant ^ nearest AS other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .distinct()
        .filter(f"bit_count(a ^ b) <= {max_distance}")
    )


def with_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Adds ``fingerprint`` (a signed 64-bit integer), ``component_id`` (the smallest ``doc_id`` in the
    group) and ``kept`` (true for that document). Exact duplicates are collapsed to one fingerprint
    before matching, however many there are.

    Null and blank texts have fingerprint 0, which is matched like any other. Null IDs sort last in
    their group, and a group with only null IDs has a null ``component_id``. Rows with the same ID
    and text get the same results. Other columns pass through unless an output column has the same
    name. Texts are never truncated, and empty input produces empty output.
    """
    keyed_df = with_doc_key(docs)
    grouped_df = join_on_doc_key(
        keyed_df, _compute_simhash_groups(keyed_df, shingle_words, max_distance)
    )
    output_exprs = {"component_id": "first_key.id", "kept": "doc_key = first_key"}
    return restore_passthrough_columns(
        grouped_df, docs, fingerprint="fingerprint", **output_exprs
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``with_simhash_groups`` group, with its columns unchanged."""
    keyed_df = with_doc_key(docs)
    canonical_keys = _compute_simhash_groups(
        keyed_df, shingle_words, max_distance
    ).filter("doc_key = first_key")

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(
            join_on_doc_key(df, canonical_keys, "left_semi"), ["doc_key"], ["doc_id"]
        )

    return restore_passthrough_columns(
        filter_with_late_materialization(keyed_df, deduplicate), docs
    )


def _compute_simhash_groups(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``fingerprint`` of each ``doc_key`` and the ``first_key`` of its group."""

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = [compute_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    doc_fingerprints = keyed_df.select(
        "doc_key", fingerprint_udf(expr(TEXT_BYTES)).alias("fingerprint")
    )
    doc_fingerprints = saved(doc_fingerprints.distinct())
    # Fingerprints are tiny but explode into many variants, so don't let AQE coalesce partitions.
    n_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vertices = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_key").alias("first_key")
    )
    vertices = saved(vertices.repartition(n_partitions, "fingerprint"))

    edges = find_similar_fingerprint_pairs(vertices, max_distance)
    components = saved(with_components(vertices, "fingerprint", edges))
    canonical_keys = components.groupBy("component").agg(
        F.min("first_key").alias("first_key")
    )
    groups = salted_join(
        components.drop("first_key"), canonical_keys, ["component"]
    ).drop("component")
    return salted_join(doc_fingerprints, groups, ["fingerprint"])
