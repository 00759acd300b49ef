"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane through the origin, and vectors close to
the plane spill into both children (Dasgupta and Sinha, 2013). A node's plane is derived from a hash
of its path, so trees are never stored and each task routes its own vectors through the whole forest.

Only quantized codes are shuffled to the leaves. Each leaf groups its candidate matches into
*buckets*, and full vectors are shuffled only for verification within those buckets. A bucket
produced by several trees is verified once.

A large group of near-duplicates causes an oversized leaf in every tree. It is extracted as one
dense cluster (the ``crowd`` column) whose internal pairs are evaluated once, and the leaves compare
its members only with vectors outside the cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, cos, log, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from homesift.functions.sql import exprs, let, with_columns
from homesift.llm.arrays import (
    flatten_binary,
    sizes_to_offsets,
    splitmix64,
    iter_slices,
)
from homesift.llm.coarse_vectors import (
    SCREENING_TOLERANCE,
    quantize_vectors,
    candidate_pair_mask,
)
from homesift.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from homesift.operators.components import with_components
from homesift.operators.skew import (
    MaterializedFrame,
    lookup_join,
    materialize_with_stats,
    salted_join,
    saved,
    checkpoint_with_aggregates,
)

_STANDARD_NORMAL = NormalDist()
_MIN_TREES = 8
_MAX_BATCH_VALUES = 1 << 19
# Far larger than double-precision rounding error, so a clique never contains an unlinked pair.
_ROUNDING_TOLERANCE = 1e-9
# Cluster radius around a pivot, as a multiple of the maximum angle between linked vectors.
_CLUSTER_WIDTH = 1.5
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
# 128-bit hash of a vector, used as the join key when joining results back to the input rows.
_DIGEST = "struct(xxhash64(0, vector), xxhash64(1, vector))"


@dataclass(frozen=True)
class Forest:
    """Forest parameters. ``spill`` is in standard deviations of a unit vector's projection."""

    n_trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> "Forest":
        """Choose the depth for an average ``leaf_size`` and the number of trees for ``recall``.

        A pair at ``min_cosine`` then shares a leaf with probability ``recall``, and a closer pair
        with a higher one. This holds for any input because the hyperplanes are data-independent.
        """
        depth = max(
            1, ceil(log(leaf_size / max(n_vectors, 1), _STANDARD_NORMAL.cdf(spill)))
        )
        miss_probability = 1 - (1 - _separation_probability(min_cosine, spill)) ** depth
        n_trees = ceil(log(1 - recall, miss_probability)) if miss_probability > 0 else 1
        return cls(max(n_trees, _MIN_TREES), depth, spill, seed)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and leaf id of every leaf assignment, ordered by row."""
        n_rows, dim = unit_vectors.shape
        forest_hash = splitmix64(splitmix64(np.array([self.seed])) + np.uint64(dim))
        roots = splitmix64(forest_hash + np.arange(self.n_trees, dtype=np.uint64))
        rows = np.arange(n_rows).repeat(self.n_trees)
        nodes = np.tile(roots, n_rows)
        for _ in range(self.depth):
            unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
            projections = (
                unit_vectors[rows] * _random_directions(unique_nodes, dim)[node_idx]
            ).sum(axis=1)
            parent, side = np.column_stack(
                [projections <= self.spill, projections > -self.spill]
            ).nonzero()
            rows = rows[parent]
            nodes = splitmix64(nodes[parent] + side.astype(np.uint64))
        return rows, nodes.view(np.int64)


def with_embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 512,
    spill: float = 0.08,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``min_cosine``.

    Adds ``n_links``, the number of other rows a row is linked to, ``component_id``, the smallest
    ``vec_id`` in its connected component, and ``kept``, which flags the row with that id. Every
    link is verified in double precision; see ``Forest.sized_for`` for the recall guarantee.

    Identical vectors are deduplicated before entering the forest. Pairs are never materialized as
    rows: a bucket returns only a link count and one edge per member. Members of a dense cluster
    that lie close to its centroid are provably linked and skip pairwise comparison. The cluster's
    remaining pairs are all compared, in tiles that are distributed across tasks.

    Null and zero vectors, and vectors with a null or non-finite component, are never linked.
    Neither are rows without an id, which are kept with a null ``component_id``. Only vectors of
    the same dimension are compared. Duplicate rows are linked to each other, while rows that only
    share an id are each evaluated on their own vector. Other columns are passed through unless an
    output column has the same name. Vectors are never truncated, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 0 <= spill <= 1):
        raise ValueError("min_cosine, recall and spill must lie between 0 and 1.")
    input_df = alias_passthrough_columns(vectors, "vec_id", "embedding")
    input_df = with_columns(
        input_df, vector=f"if({_IS_VALID_VECTOR}, embedding, array())"
    )
    distinct_df = input_df.filter("size(vector) > 0").groupBy("vector")
    distinct_df = distinct_df.agg(
        *exprs("bigint(min(vec_id)) AS first_id", "count(*) AS n_copies")
    )
    distinct_df = with_columns(distinct_df, node="monotonically_increasing_id()")
    distinct_df, (n_vectors,) = checkpoint_with_aggregates(distinct_df, "count(*)")

    forest = Forest.sized_for(n_vectors, min_cosine, recall, leaf_size, spill, seed)
    buckets_df = _assign_buckets(distinct_df, forest, min_cosine, 4 * leaf_size)
    bucketed_df = saved(lookup_join(distinct_df.drop("first_id"), buckets_df, ["node"]))
    links_df = saved(_find_links(bucketed_df, min_cosine, leaf_size))
    link_counts_df = links_df.groupBy("node").agg(*exprs("sum(n_links) AS n_links"))
    nodes_df = (
        with_columns(distinct_df, digest=_DIGEST)
        .drop("vector")
        .join(link_counts_df, "node", "left")
    )
    nodes_df = nodes_df.filter("n_links > 0 OR n_copies > 1")
    components_df = saved(
        with_components(nodes_df, "node", links_df.selectExpr("node AS a", "hub AS b"))
    )
    min_ids_df = components_df.groupBy("component").agg(
        *exprs("min(first_id) AS first_id")
    )
    groups_df = salted_join(components_df.drop("first_id"), min_ids_df, ["component"])

    component_expr = "coalesce(first_id, vec_id)"
    return restore_passthrough_columns(
        salted_join(
            with_columns(input_df, digest=_DIGEST), groups_df, ["digest"], "left"
        ),
        vectors,
        n_links="coalesce(n_links, 0) + coalesce(n_copies - 1, 0)",
        component_id=component_expr,
        kept=f"vec_id <=> {component_expr}",
    )


def _assign_buckets(
    distinct_df: DataFrame, forest: Forest, min_cosine: float, max_leaf_size: int
) -> DataFrame:
    """Return the ``buckets`` of each ``node`` that has any.

    Linked nodes that share a leaf also share a bucket. A leaf with more than ``max_leaf_size``
    members is too large for one task, so it becomes a single bucket without being filtered.
    """
    schema = "node bigint, code binary, leaves array<bigint>"
    encoded_df = saved(
        distinct_df.select("node", "vector").mapInArrow(
            partial(_encode_batches, forest), schema
        )
    )
    members_df = encoded_df.selectExpr("node", "code", "explode(leaves) AS leaf")
    oversized_df = members_df.groupBy("leaf").count().filter(f"count > {max_leaf_size}")
    members_df = lookup_join(members_df, oversized_df, ["leaf"], "left")

    def bucket_leaf(leaf: pa.Table) -> pa.Table:
        return _buckets_in_leaf(leaf, min_cosine)

    by_leaf = _repartition_and_group(
        members_df.filter("count IS NULL").drop("count"), "leaf"
    )
    return (
        by_leaf.applyInArrow(bucket_leaf, "node bigint, bucket bigint")
        .union(members_df.filter("count IS NOT NULL").select("node", "leaf"))
        .groupBy("node")
        .agg(*exprs("collect_set(bucket) AS buckets"))
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so that small but CPU-heavy partitions aren't coalesced."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _find_links(bucketed_df: DataFrame, min_cosine: float, leaf_size: int) -> DataFrame:
    """Return rows of a ``node``, a partial ``n_links`` count and a ``hub`` node in its component."""
    members_df = with_columns(bucketed_df, bucket="explode(buckets)")
    oversized = materialize_with_stats(
        members_df.groupBy("bucket").count().filter(f"count > {2 * leaf_size}")
    )
    if not oversized.n_rows:
        return _compare_pairs(
            with_columns(bucketed_df, clique="bigint(NULL)"), min_cosine, 4 * leaf_size
        )

    bucketed_df = saved(
        bucketed_df.join(
            _cluster_oversized_buckets(members_df, oversized, min_cosine),
            "node",
            "left",
        )
    )
    clustered_df = _with_cliques(bucketed_df.filter("crowd IS NOT NULL"), min_cosine)
    # Treat each cluster as a clique in the leaf buckets, as its pairs are counted in its own bucket.
    leaf_members_df = bucketed_df.withColumnRenamed("crowd", "clique")
    cluster_members_df = with_columns(clustered_df, buckets="array(crowd)").drop(
        "crowd"
    )
    links_df = _compare_pairs(
        leaf_members_df.unionByName(cluster_members_df), min_cosine, 4 * leaf_size
    )
    return links_df.union(_clique_links(clustered_df))


def _cluster_oversized_buckets(
    members_df: DataFrame, oversized: MaterializedFrame, min_cosine: float
) -> DataFrame:
    """Return the cluster id (``crowd``) of each ``node`` that belongs to a dense cluster.

    Each oversized bucket picks a random member as its pivot and selects the members near it. Each
    such group is then merged into the largest group it overlaps. Merging runs only once, so a chain
    of overlaps cannot put distant vectors in the same cluster.
    """
    pivots_df = lookup_join(members_df, oversized, ["bucket"]).groupBy(
        "bucket", "count"
    )
    pivots_df = pivots_df.agg(
        *exprs("min_by(vector, xxhash64(vector, bucket)) AS pivot")
    )
    neighbors_df = lookup_join(
        members_df, with_columns(pivots_df, pivot=_l2_normalize("pivot")), ["bucket"]
    )
    neighbors_df = neighbors_df.filter(
        f"{_cosine_to('pivot')} >= {cos(_CLUSTER_WIDTH * acos(min_cosine))!r}D"
    )
    neighbors_df = saved(
        neighbors_df.selectExpr("node", "bucket", "struct(count, bucket) AS largest")
    )

    max_agg = exprs("max(largest) AS largest")
    node_buckets_df = neighbors_df.drop("largest")
    by_bucket = node_buckets_df.join(
        neighbors_df.groupBy("node").agg(*max_agg), "node"
    ).groupBy("bucket")
    node_max_df = (
        lookup_join(node_buckets_df, by_bucket.agg(*max_agg), ["bucket"])
        .groupBy("node")
        .agg(*max_agg)
    )
    return node_max_df.selectExpr("node", "xxhash64(largest.bucket) AS crowd")


def _with_cliques(clustered_df: DataFrame, min_cosine: float) -> DataFrame:
    """Add a nullable ``clique`` column. Any two members of a clique are linked.

    By the triangle inequality, two vectors within half the maximum link angle of their cluster's
    centroid are within the full angle of each other.
    """
    centroids_df = (
        clustered_df.selectExpr(
            "crowd", f"posexplode({_l2_normalize('vector')}) AS (axis, x)"
        )
        .groupBy("crowd", "axis")
        .agg(*exprs("sum(x) AS x"))
        .groupBy("crowd")
        .agg(*exprs("sort_array(collect_list(struct(axis, x))).x AS centroid"))
        .filter("exists(centroid, x -> x != 0)")
    )
    centroids_df = with_columns(centroids_df, centroid=_l2_normalize("centroid"))
    is_near_centroid = f"{_cosine_to('centroid')} >= {sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE!r}D"
    joined_df = lookup_join(clustered_df, centroids_df, ["crowd"], "left")
    return saved(
        with_columns(joined_df, clique=f"if({is_near_centroid}, crowd, NULL)").drop(
            "centroid"
        )
    )


def _cosine_to(unit_vector: str) -> str:
    return _array_sum(
        f"zip_with({_l2_normalize('vector')}, {unit_vector}, (a, b) -> a * b)"
    )


def _l2_normalize(vector: str) -> str:
    def divide(values: str, divisor_expr: str) -> str:
        return let(
            "divisor",
            divisor_expr,
            lambda divisor: f"transform({values}, x -> x / {divisor})",
        )

    scaled = divide(vector, f"array_max(transform({vector}, x -> double(abs(x))))")
    return let(
        "scaled", scaled, lambda vec: divide(vec, f"sqrt({_array_sum(vec, 'x * x')})")
    )


def _array_sum(values: str, term: str = "x") -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + {term})"


def _clique_links(clustered_df: DataFrame) -> DataFrame:
    """Return the links within each clique, in the same column layout as ``_compare_pairs``."""
    members_df = clustered_df.filter("clique IS NOT NULL").select(
        "clique", "node", "n_copies"
    )
    totals_df = members_df.groupBy("clique").agg(
        *exprs("sum(n_copies) AS n_rows", "min(node) AS hub")
    )
    return lookup_join(members_df, totals_df, ["clique"]).selectExpr(
        "node", "n_rows - n_copies", "hub"
    )


def _compare_pairs(
    bucketed_df: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Compare the pairs in each bucket, skipping those within a clique.

    Returns rows of a ``node``, a partial ``n_links`` count and a ``hub`` node in its component.
    """
    members_df = with_columns(bucketed_df, bucket="explode(buckets)")
    # Split a large bucket into blocks, with its largest clique in the last ones. A tile is one
    # block or a pair of blocks; tiles that would lie entirely within that clique are skipped.
    clique_size = "if(clique IS NULL, 0, count)"
    block_counts_df = (
        members_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            *exprs(
                f"sum(count) > {tile_size} AS is_large",
                f"max(struct({clique_size}, clique)).clique AS crowd",
                f"int(ceil((sum(count) - max({clique_size})) / {tile_size})) AS n_loose",
                f"int(ceil(max({clique_size}) / {tile_size})) AS n_crowded",
            )
        )
        .filter("is_large OR n_loose = 0")
    )
    members_df = lookup_join(members_df, block_counts_df, ["bucket"], "left").fillna(
        {"n_loose": 1, "n_crowded": 0}
    )
    row_hash = "xxhash64(vector, bucket)"
    members_df = with_columns(
        members_df.filter("n_loose > 0"),
        block=f"int(if(clique = crowd, n_loose + pmod({row_hash}, n_crowded), pmod({row_hash}, n_loose)))",
        other="explode(sequence(0, n_loose - 1 + if(clique = crowd, 0, n_crowded)))",
    )
    tiles_df = members_df.selectExpr(
        *bucketed_df.columns,
        "bucket",
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, min_cosine)

    by_tile = _repartition_and_group(tiles_df, "bucket", "low", "high")
    return by_tile.applyInArrow(
        find_tile_links, "node bigint, n_links bigint, hub bigint"
    )


def _encode_batches(
    forest: Forest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for chunk in iter_slices(
                len(dim_batch), _MAX_BATCH_VALUES // (dim * forest.n_trees) + 1
            ):
                values, norms = _to_scaled_matrix(dim_batch["vector"][chunk])
                unit_vectors = values / norms[:, None]
                codes = pa.array(
                    [code.tobytes() for code in quantize_vectors(unit_vectors)],
                    pa.binary(),
                )
                rows, leaves = forest.leaves(unit_vectors)
                leaf_lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(rows)), leaves
                )
                yield pa.record_batch(
                    {
                        "node": dim_batch["node"][chunk],
                        "code": codes,
                        "leaves": leaf_lists,
                    }
                )


def _buckets_in_leaf(leaf: pa.Table, min_cosine: float) -> pa.Table:
    """Return the connected components of a leaf's candidate pairs, keyed by a hash of their members."""
    nodes = leaf["node"].to_numpy()
    rows = np.arange(len(leaf))
    codes = flatten_binary(leaf["code"].combine_chunks())[0].reshape(len(leaf), -1)
    is_candidate = np.triu(candidate_pair_mask(codes, min_cosine), 1)
    roots = _min_connected_rows(len(leaf), rows, rows, is_candidate)
    bucket_ids = np.zeros(len(leaf), np.uint64)
    np.add.at(bucket_ids, roots, splitmix64(nodes))
    has_candidates = np.bincount(roots)[roots] > 1
    return pa.table({"node": nodes, "bucket": bucket_ids[roots].view(np.int64)}).filter(
        has_candidates
    )


def _links_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    bucket, low, high = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    values, norms = _to_scaled_matrix(tile["vector"].combine_chunks())
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    unit_vectors = (values / norms[:, None]).astype(np.float32)
    is_candidate = (
        unit_vectors[left] @ unit_vectors[right].T >= min_cosine - SCREENING_TOLERANCE
    )
    if low == high:
        is_candidate &= left[:, None] < right
    if tile["clique"].null_count < len(tile):
        encoded_cliques = tile["clique"].combine_chunks().dictionary_encode()
        cliques = encoded_cliques.indices.fill_null(-1).to_numpy()
        is_candidate &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_link = is_candidate[left_mask][:, right_mask]

    is_link &= (
        values[left] @ values[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    is_link &= ~_share_smaller_bucket(
        tile["buckets"].combine_chunks(), left, right, bucket
    )
    n_links = np.zeros(len(nodes), np.int64)
    n_links[left] += np.einsum("ij,j->i", is_link, n_copies[right])
    n_links[right] += np.einsum("ij,i->j", is_link, n_copies[left])
    linked_rows = n_links.nonzero()[0]
    roots = _min_connected_rows(len(nodes), left, right, is_link)[linked_rows]
    return pa.table(
        {
            "node": nodes[linked_rows],
            "n_links": n_links[linked_rows],
            "hub": nodes[roots],
        }
    )


def _share_smaller_bucket(
    buckets: pa.ListArray, left: np.ndarray, right: np.ndarray, bucket: int
) -> np.ndarray:
    """Flag pairs that also share a bucket with a smaller id; a pair is counted only in its smallest."""
    bucket_lists = buckets.take(np.concatenate([left, right]))
    rows = np.arange(len(bucket_lists)).repeat(bucket_lists.value_lengths().to_numpy())
    bucket_ids = bucket_lists.flatten().to_numpy()
    smaller_ids, columns = np.unique(
        bucket_ids[bucket_ids < bucket], return_inverse=True
    )
    is_member = np.zeros((len(bucket_lists), len(smaller_ids)), bool)
    is_member[rows[bucket_ids < bucket], columns] = True
    left_membership = is_member[: len(left)]
    right_membership = is_member[len(left) :]
    is_shared = left_membership.any(axis=0) & right_membership.any(axis=0)
    return (
        left_membership[:, is_shared].astype(np.float32)
        @ right_membership[:, is_shared].T.astype(np.float32)
        > 0
    )


def _min_connected_rows(
    n_rows: int, left: np.ndarray, right: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in the connected component of each row of a tile."""
    roots = np.arange(n_rows)
    # One link per row connects nearly all of a dense tile, which avoids enumerating all its links.
    for src, dst, adjacency in ((left, right, is_link), (right, left, is_link.T)):
        if (has_link := adjacency.any(axis=1)).any():
            roots = _union_components(
                roots, src[has_link], dst[adjacency.argmax(axis=1)[has_link]]
            )
    a, b = (is_link & (roots[left, None] != roots[right])).nonzero()
    return _union_components(roots, left[a], right[b])


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = roots[a], roots[b]
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = (roots[a] != roots[b]).nonzero()[0]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
    return values, np.sqrt((values * values).sum(axis=1))


def _random_directions(nodes: np.ndarray, dim: int) -> np.ndarray:
    """Generate a standard normal vector per node by applying the Box-Muller transform to hashes."""
    bits = splitmix64(splitmix64(~nodes)[:, None] + np.arange(dim, dtype=np.uint64))
    radius, angle = (((bits >> shift & 0xFFFFFF) + 0.5) / 2**24 for shift in (0, 32))
    return np.sqrt(-2 * np.log(radius)) * np.cos((2 * np.pi * angle).astype(np.float32))


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that two vectors at this cosine share no child after one split."""
    if cosine >= 1:
        return 0.0
    step, stddev = 0.002, sqrt(1 - cosine**2)
    projections = np.arange(spill + step / 2, 6, step)
    densities = (
        _STANDARD_NORMAL.pdf(x) * _STANDARD_NORMAL.cdf((-spill - cosine * x) / stddev)
        for x in projections
    )
    return 2 * step * sum(densities)
