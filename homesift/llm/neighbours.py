"""Approximate nearest neighbour search by inner product, using multi-index hashing.

A query's candidates are exactly the rows whose learned binary codes are within a Hamming radius of
its own code. Only candidates are scored on the original vectors. The radius is calibrated on
sampled rows: it is the smallest that reaches the target recall of their true neighbours.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homesift.functions.sql import with_columns
from homesift.llm.arrays import iter_slices, expand_counts
from homesift.llm.binary_codes import WORD_BITS, Coder, MultiIndex, popcount
from homesift.llm.tiles import TileInput, search_in_tiles
from homesift.operators.skew import saved, checkpoint_with_aggregates, top_n_per_key

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""
_NORM = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
_SEARCH_RESULT_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score double"
_NEAREST_FIRST = ["score DESC", "vec_id"]
_N_CALIBRATION_QUERIES = 256
_MATMUL_BATCH_SIZE = 1 << 16
_SCAN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class VectorIndex:
    """Checkpointed vectors with their trained coder and radius. Built by ``index_vectors``."""

    vectors: TileInput
    length: int
    coder: Coder
    radius: int
    k: int
    tile_values: int

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each (``vec_id``, ``embedding``).

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the inner
        product in double precision. Ties are broken by the smaller id, and rows with the query's
        own id are excluded. A query with fewer than ``k`` rows within the radius is retried with a
        larger radius, so it returns fewer only if no more exist. Tiling does not affect the result.

        Invalid and duplicate queries are handled like indexed rows; see ``index_vectors``. Queries
        with the same id but different vectors are ranked separately.
        """
        pending = with_columns(
            _filter_valid_vectors(queries), query_no="monotonically_increasing_id()"
        )
        n_bits = self.coder.projection.shape[1]
        results = []
        for radius in [*range(self.radius, n_bits, n_bits // 8), n_bits]:
            pending, (n_pending,) = checkpoint_with_aggregates(pending, "count(*)")
            if results and not n_pending:
                break
            n_blocks = ceil(n_pending * (self.length + 2 * self.k) / self.tile_values)
            search_fn = partial(_search_tile, self.coder, self.length, radius, self.k)
            query_blocks = TileInput(pending, n_pending, n_blocks)
            matches = search_in_tiles(
                self.vectors, query_blocks, search_fn, _SEARCH_RESULT_SCHEMA
            )
            matches = saved(
                top_n_per_key(matches, ["query_no"], _NEAREST_FIRST, self.k, "rank")
            )
            completed = matches.filter(
                f"rank = {self.k if radius < n_bits else 1}"
            ).select("query_no")
            results.append(matches.join(completed, "query_no", "left_semi"))
            pending = pending.join(completed, "query_no", "left_anti")
        return reduce(DataFrame.union, results).select(
            "query_id", "rank", "vec_id", "score"
        )


def index_vectors(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_bits: int = 64,
    sample_rows: int = 4096,
    tile_values: int = 1 << 22,
    seed: int = 0,
) -> VectorIndex:
    """Build a ``k``-nearest-neighbour index over rows of (``vec_id``, ``embedding``).

    Binary codes of ``n_bits`` are learned from at most ``sample_rows`` rows. One full table scan
    finds the exact neighbours of 256 of those rows, which calibrate the radius for the target
    ``recall``. Each task holds about ``tile_values`` components of indexed vectors, and as many of
    query vectors.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. Exact duplicates are removed, but rows with the same id and different
    vectors are all kept. Vectors are zero-padded to the maximum length. Other columns are ignored,
    and searching an empty index returns no rows.
    """
    if k < 1 or not 0 < recall <= 1 or n_bits < 1 or n_bits % WORD_BITS:
        raise ValueError(
            "k must be positive, recall a share, and n_bits a multiple of 64."
        )
    valid_vectors, (n_rows, length, max_norm) = checkpoint_with_aggregates(
        _filter_valid_vectors(vectors),
        "count(*)",
        "coalesce(max(size(vector)), 1)",
        f"max({_NORM})",
    )
    sample_df = with_columns(valid_vectors, lot=f"xxhash64(vec_id, vector, {seed})")
    sample_df = sample_df.filter(f"pmod(lot, {max(n_rows, 1)}) < {sample_rows}")
    sample = sample_df.sort("lot").limit(sample_rows).toArrow()
    coder = Coder.learned_from(
        _to_padded_matrix(sample, length), max_norm or 1.0, n_bits, seed
    )

    radius = n_bits
    if distances := _neighbour_hamming_distances(
        valid_vectors, sample[:_N_CALIBRATION_QUERIES], coder, length, k
    ):
        radius = (
            sorted(distances)[ceil(recall * len(distances)) - 1]
            if n_rows > k
            else n_bits
        )
    tile_input = TileInput(valid_vectors, n_rows, ceil(n_rows * length / tile_values))
    return VectorIndex(tile_input, length, coder, radius, k, tile_values)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    return df.filter(_IS_VALID_VECTOR).distinct()


def _neighbour_hamming_distances(
    df: DataFrame, calibration_queries: pa.Table, coder: Coder, length: int, k: int
) -> list[int]:
    """Return the Hamming distances from each calibration query to its ``k`` exact neighbours."""
    query_ids = calibration_queries["vec_id"].to_numpy()
    queries = _to_padded_matrix(calibration_queries, length)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_codes = coder.query_codes(queries)
        score_thresholds = np.full((len(queries), 1), -inf)
        for batch in batches:
            for batch_slice in iter_slices(len(batch), _SCAN_BATCH_SIZE):
                vectors = _to_padded_matrix(batch[batch_slice], length)
                scores = queries @ vectors.T
                scores[
                    query_ids[:, None] == batch["vec_id"][batch_slice].to_numpy()
                ] = -inf
                top_k = (-scores).argpartition(min(k, len(vectors)) - 1, axis=1)[:, :k]
                scores = np.take_along_axis(scores, top_k, axis=1)
                query_idx, top_k_idx = (scores > score_thresholds).nonzero()
                if len(vectors) >= k:
                    score_thresholds = np.maximum(
                        score_thresholds, scores.min(axis=1, keepdims=True)
                    )
                differing_bits = (
                    query_codes[query_idx]
                    ^ coder.row_codes(vectors)[top_k[query_idx, top_k_idx]]
                )
                columns = {"trial": query_idx, "score": scores[query_idx, top_k_idx]}
                yield pa.record_batch(
                    {**columns, "distance": popcount(differing_bits).astype(int)}
                )

    candidates = df.mapInArrow(
        scan_partition, "trial bigint, score double, distance bigint"
    )
    nearest = top_n_per_key(
        candidates, ["trial"], ["score DESC", "distance DESC"], k, "rank"
    )
    return [row.distance for row in nearest.select("distance").collect()]


def _search_tile(
    coder: Coder, length: int, radius: int, k: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors = _to_padded_matrix(shard, length)
    queries = _to_padded_matrix(block, length)
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    batch_size = _MATMUL_BATCH_SIZE // length + 1

    top_k_rows = []
    index = MultiIndex(coder.row_codes(vectors))
    for query_idx, candidates in index.within(coder.query_codes(queries), radius):
        candidates = candidates.compress(ids.take(candidates) != query_ids[query_idx])
        scores = np.empty(len(candidates))
        for batch_slice in iter_slices(len(candidates), batch_size):
            np.einsum(
                "ij,j->i",
                vectors.take(candidates[batch_slice], axis=0),
                queries[query_idx],
                out=scores[batch_slice],
            )
        top_k_rows.append(candidates[_top_k_indices(scores, k)])

    # Rescore with a strictly sequential sum so that equal vectors get equal scores on any CPU.
    query_idx = expand_counts(np.fromiter(map(len, top_k_rows), int))[0]
    row_idx = np.concatenate([np.zeros(0, int), *top_k_rows])
    scores = np.empty(len(query_idx))
    for batch_slice in iter_slices(len(query_idx), batch_size):
        scores[batch_slice] = (
            queries[query_idx[batch_slice]] * vectors[row_idx[batch_slice]]
        ).cumsum(axis=1)[:, -1]
    query_columns = {
        "query_no": block["query_no"].take(query_idx),
        "query_id": query_ids[query_idx],
    }
    return pa.table({**query_columns, "vec_id": ids[row_idx], "score": scores})


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    # Products that overflow to both +inf and -inf sum to NaN; rank those scores last.
    scores = np.fmax(scores, -inf)
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _to_padded_matrix(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    """Return the vectors as a float64 matrix, truncated or zero-padded to ``length`` columns."""
    vectors = pa.table(rows)["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == length).all():
        return values.astype(np.float64).reshape(-1, length)
    matrix, (row_idx, col_idx) = np.zeros((len(vectors), length)), expand_counts(
        lengths
    )
    matrix[row_idx[col_idx < length], col_idx[col_idx < length]] = values[
        col_idx < length
    ]
    return matrix
