"""Exact top-k BM25 retrieval for many queries, using integer scores and ball trees.

A score is the inner product of a query's term weights and a document's term impacts. Texts are
read once and never shuffled: each is reduced to its length and its counts of the query terms. Only
these are partitioned into shards, and a task builds a tree for each shard.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from homesift.functions.sql import exprs
from homesift.llm.arrays import (
    sizes_to_offsets,
    expand_counts,
    iter_weighted_slices,
    iter_word_batches,
)
from homesift.llm.ball_tree import BallTree, SparseRows
from homesift.llm.tiles import TileInput, search_in_tiles
from homesift.operators.skew import (
    MaterializedFrame,
    lookup_join,
    materialize_with_stats,
    saved,
    checkpoint_with_aggregates,
    top_n_per_key,
)

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_TERM_COUNTS_SCHEMA = "n_terms bigint, terms string, counts array<int>"
_COUNT_BATCH_SIZE = 4 << 20
_EXPLODE_TERMS = "explode(split(terms, ' ')) AS term"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b).

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has weight
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. If it occurs ``tf`` times among the ``n`` terms of a
    document, its impact there is ``10^9 tf div (1000 tf + k1_tenths m)``, where ``m`` is
    ``100 - b_percent + (b_percent n N div L)``.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b lies between 0 and 100 percent."
            )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    leaf_size: int = 16,
    tile_terms: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` documents for each query in ``items`` (``item_id``, ``text``).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``, the sum of weight times
    impact over the item's distinct terms. Only positive scores are returned, and ties go to the
    smaller id. Tokenization lowercases ASCII letters and treats ASCII punctuation as a separator.
    Each task holds about ``tile_terms`` document terms and as many query terms. Neither
    ``tile_terms`` nor ``leaf_size`` affects the result.

    Null or empty texts have no terms and are excluded from the document count ``N``. Texts are never
    truncated. Every row of ``docs`` is a separate document, including duplicates, and null ids sort
    last in ties. Items with the same id, including null, are merged into one query with all their
    terms. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or leaf_size < 1:
        raise ValueError("k and leaf_size must be positive.")
    query_terms_df = (
        _compute_term_counts(items, "item_id")
        .filter("n_terms > 0")
        .selectExpr("item_id", _EXPLODE_TERMS)
    )
    query_terms_df = saved(query_terms_df.distinct())
    vocabulary = materialize_with_stats(query_terms_df.select("term").distinct())
    term_counts_df, (n_docs, n_terms, n_postings) = checkpoint_with_aggregates(
        _compute_term_counts(
            docs, "doc_id", _collect_vocabulary_if_small(vocabulary)
        ).filter("n_terms > 0"),
        *("count(*)", "coalesce(sum(n_terms), 1)", "coalesce(sum(size(counts)), 0)"),
    )
    term_counts_df = term_counts_df.filter("size(counts) > 0")

    doc_freqs_df = lookup_join(
        term_counts_df.selectExpr(_EXPLODE_TERMS).groupBy("term").count(),
        vocabulary,
        ["term"],
    )
    idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * count + 1))) AS weight"
    weights_df = doc_freqs_df.selectExpr("term", idf_expr).filter("weight > 0")
    queries_df = lookup_join(query_terms_df, weights_df, ["term"]).groupBy("item_id")
    queries_df, (n_items, n_query_terms) = checkpoint_with_aggregates(
        queries_df.agg(*exprs("collect_list(struct(term, weight)) AS weights")),
        *("count(*)", "coalesce(sum(size(weights)), 0)"),
    )

    b = scoring.b_percent
    length_norm = (
        f"100 - {b} + CAST(n_terms AS decimal(38)) * {b * n_docs} DIV {n_terms}"
    )
    doc_vectors_df = term_counts_df.selectExpr(
        "* EXCEPT (n_terms)", f"{scoring.k1_tenths} * ({length_norm}) AS damping"
    )
    candidates_df = search_in_tiles(
        TileInput(doc_vectors_df, n_docs, ceil(n_postings / tile_terms)),
        TileInput(
            queries_df, n_items, ceil((n_query_terms + k * n_items) / tile_terms)
        ),
        partial(_top_k_in_tile, k, leaf_size),
        StructType(
            [query_terms_df.schema["item_id"], doc_vectors_df.schema["doc_id"]]
        ).add("score", "long"),
    )
    top_k_df = top_n_per_key(
        candidates_df, ["item_id"], ["score DESC", "doc_id NULLS LAST"], k, "rank"
    )
    return top_k_df.select("item_id", "rank", "doc_id", "score")


def _collect_vocabulary_if_small(
    vocabulary: MaterializedFrame,
) -> frozenset[bytes] | None:
    """Collect the terms if they are small enough to broadcast; otherwise each tile filters its own."""
    if not vocabulary.fits_broadcast:
        return None
    return frozenset(vocabulary.rows.toArrow()["term"].cast(pa.binary()).to_pylist())


def _compute_term_counts(
    df: DataFrame, id_col: str, allowed_terms: frozenset[bytes] | None = None
) -> DataFrame:
    """Return each text's ``n_terms``, its distinct allowed ``terms`` as one string, and their counts."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = pc.binary_length(batch["bytes"]).to_numpy()
            for chunk in iter_weighted_slices(n_bytes, _COUNT_BATCH_SIZE):
                columns = _count_batch_terms(
                    batch["bytes"][chunk].to_pylist(), allowed_terms
                )
                yield pa.record_batch({id_col: batch[id_col][chunk], **columns})

    texts_df = df.selectExpr(
        id_col, "CAST(make_valid_utf8(coalesce(text, '')) AS binary) AS bytes"
    )
    schema = StructType(
        [texts_df.schema[id_col], *StructType.fromDDL(_TERM_COUNTS_SCHEMA)]
    )
    return texts_df.mapInArrow(count_terms, schema.toNullable())


def _count_batch_terms(
    texts: Iterable[bytes], allowed_terms: frozenset[bytes] | None
) -> dict[str, pa.Array]:
    text_lengths = []
    terms = []
    sizes = []
    counts = []
    for text in texts:
        n_terms, counter = 0, Counter()
        for words in iter_word_batches(text.translate(_NORMALIZATION_TABLE)):
            n_terms += len(words)
            counter.update(
                words
                if allowed_terms is None
                else filter(allowed_terms.__contains__, words)
            )
        text_lengths.append(n_terms)
        terms.append(b" ".join(counter))
        sizes.append(len(counter))
        counts.extend(counter.values())
    return {
        "n_terms": pa.array(text_lengths, pa.int64()),
        "terms": pa.array(terms, pa.string()),
        "counts": pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), pa.array(counts, pa.int32())
        ),
    }


def _top_k_in_tile(
    k: int, leaf_size: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    weight_lists = block["weights"].combine_chunks()
    query_terms, weights = weight_lists.flatten().flatten()
    encoded_terms = query_terms.dictionary_encode()
    sizes = weight_lists.value_lengths().to_numpy()
    queries = SparseRows(sizes, encoded_terms.indices.to_numpy(), weights.to_numpy())

    shard = shard.sort_by("doc_id")
    counts = shard["counts"].combine_chunks()
    doc_terms = pc.split_pattern(shard["terms"].combine_chunks(), " ").flatten()
    term_ids = pc.index_in(doc_terms, encoded_terms.dictionary).fill_null(-1).to_numpy()
    rows = expand_counts(counts.value_lengths().to_numpy())[0][term_ids >= 0]
    term_freqs = counts.flatten().to_numpy()[term_ids >= 0].astype(np.int64)
    impacts = (
        10**9 * term_freqs // (1000 * term_freqs + shard["damping"].to_numpy()[rows])
    )
    doc_vectors = SparseRows(
        np.bincount(rows, minlength=len(shard)), term_ids[term_ids >= 0], impacts
    )

    tree = BallTree(doc_vectors, len(encoded_terms.dictionary), leaf_size)
    query_idx, doc_idx, scores = tree.search(queries, k).pairs()
    ids = {
        "item_id": block["item_id"].take(query_idx),
        "doc_id": shard["doc_id"].take(doc_idx),
    }
    return pa.table({**ids, "score": scores})
