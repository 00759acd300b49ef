"""Exact maximum inner product search (MIPS) over sparse integer vectors.

Each tree node is a ball around the centroid of its rows (Ram and Gray, 2012), so their scores are
bounded above by ``dot(query, centroid) + |query| * radius``. The ball lies in the subspace of the
terms that occur in its rows, so only those terms contribute to ``|query|``.

Centroids are rounded to integers before the radii are computed, and square roots are rounded up.
Everything else uses integer arithmetic, so rounding never makes an upper bound too low.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from homesift.llm.arrays import (
    sizes_to_offsets,
    run_boundaries,
    iter_slices,
    expand_counts,
    iter_weighted_slices,
)
from homesift.llm.tiles import TopKAccumulator

_ROOT = 1
_POWER_ITERATIONS = 2
_QUERY_BATCH_SIZE = 256
_LOOKUP_BATCH_SIZE = 1 << 16
# Per step, a query expands this many frontier nodes or this fraction of them, whichever is larger.
_MIN_OPENED, _OPENED_SHARE = 4, 0.25


class SparseRows(NamedTuple):
    """Sparse vectors with positive ``values``. Vector ``i`` has the next ``sizes[i]`` entries."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class BallTree:
    """A balanced ball tree over sparse rows. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, vectors: SparseRows, n_terms: int, leaf_size: int) -> None:
        n_rows = len(vectors.sizes)
        depth = max(ceil(n_rows / leaf_size) - 1, 0).bit_length()
        self._n_terms = n_terms
        self._first_leaf = 1 << depth
        self._radii = np.zeros(2 << depth, np.int64)
        self._first_rows = np.full(2 << depth, n_rows)

        term_order = vectors.terms.argsort(kind="stable")
        entries = expand_counts(vectors.sizes)[0], vectors.terms, vectors.values
        level = _Level(
            np.full(n_rows, _ROOT), *(column[term_order] for column in entries), n_terms
        )
        cells, centroids = [], []
        for remaining_levels in reversed(range(depth + 1)):
            cells.append(level.cells)
            centroids.append(level.centroids)
            distances = level.squared_distances()
            np.maximum.at(self._radii, level.node_of_row, _ceil_sqrt(distances))
            np.minimum.at(self._first_rows, level.node_of_row, np.arange(n_rows))
            if remaining_levels:
                level = level.split(distances)
        # Append a sentinel larger than any lookup key so that binary searches stay in bounds.
        self._cells = np.concatenate([*cells, [np.iinfo(np.int64).max]])
        self._centroids = np.concatenate(centroids)
        self._leaves, self._first_leaf_cell = level, len(self._centroids) - len(
            level.cells
        )

    def search(self, queries: SparseRows, k: int) -> TopKAccumulator:
        """Return the ``k`` rows with the largest positive inner products for each query.

        Uses best-first search, pruning nodes that cannot beat the query's current k-th result.
        """
        top_k = TopKAccumulator(len(queries.sizes), k, 0)
        offsets = sizes_to_offsets(queries.sizes)
        for batch in iter_slices(len(queries.sizes), _QUERY_BATCH_SIZE):
            query = np.arange(batch.start, batch.stop)
            frontier = self._bounded(
                queries, offsets, query, np.full(len(query), _ROOT)
            )
            while frontier.size:
                (query, node, _), frontier = _split_frontier(frontier)
                is_leaf = node >= self._first_leaf
                for candidates in self._scores(
                    queries, offsets, query[is_leaf], node[is_leaf]
                ):
                    top_k.offer(*candidates)
                children = (2 * node[~is_leaf, None] + [0, 1]).ravel()
                expanded = self._bounded(
                    queries, offsets, query[~is_leaf].repeat(2), children
                )
                query, node, bound = frontier = np.hstack([frontier, expanded])
                frontier = frontier[
                    :, top_k.may_enter(query, self._first_rows[node], bound)
                ]
        return top_k

    def _bounded(
        self,
        queries: SparseRows,
        offsets: np.ndarray,
        query: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        """Return a three-row array of query indices, node indices and score upper bounds."""
        centroid_scores, squared_norms = np.zeros((2, len(query)), np.int64)
        for pair, cell, weight in self._shared_terms(queries, offsets, query, node):
            np.add.at(centroid_scores, pair, weight * self._centroids[cell])
            np.add.at(squared_norms, pair, weight * weight)
        return np.stack(
            [
                query,
                node,
                centroid_scores + _ceil_sqrt(squared_norms) * self._radii[node],
            ]
        )

    def _scores(
        self,
        queries: SparseRows,
        offsets: np.ndarray,
        query: np.ndarray,
        leaf: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, row, exact score) arrays for leaf rows that share a term with the query."""
        leaves = self._leaves
        n_rows = len(self._leaves.node_of_row)
        for pair, cell, weight in self._shared_terms(queries, offsets, query, leaf):
            cell = cell - self._first_leaf_cell
            match, position = expand_counts(
                leaves.bounds[cell + 1] - leaves.bounds[cell]
            )
            entry = leaves.bounds[cell][match] + position
            keys, inverse = np.unique(
                pair[match] * n_rows + leaves.rows[entry], return_inverse=True
            )
            scores = np.zeros(len(keys), np.int64)
            np.add.at(scores, inverse, weight[match] * leaves.values[entry])
            yield query[keys // n_rows], keys % n_rows, scores

    def _shared_terms(
        self,
        queries: SparseRows,
        offsets: np.ndarray,
        query: np.ndarray,
        node: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (pair index, cell, query weight) arrays for terms shared by a query-node pair."""
        sizes = queries.sizes[query]
        for batch in iter_weighted_slices(sizes, _LOOKUP_BATCH_SIZE):
            pair, position = expand_counts(sizes[batch])
            pair += batch.start
            entry = offsets[query[pair]] + position
            lookup_keys = node[pair] * self._n_terms + queries.terms[entry]
            cell = self._cells.searchsorted(lookup_keys)
            shared = np.flatnonzero(self._cells[cell] == lookup_keys)
            yield pair[shared], cell[shared], queries.values[entry[shared]]


class _Level:
    """All nodes at one tree depth. A *cell* is a (node, term) pair; entries are sorted by cell."""

    def __init__(
        self,
        node_of_row: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
        n_terms: int,
    ) -> None:
        self.node_of_row = node_of_row
        self.rows = rows
        self.values = values
        self._terms = terms
        self._n_terms = n_terms
        self._sizes = np.bincount(node_of_row)
        cell_keys = node_of_row[rows] * n_terms + terms
        self.bounds = run_boundaries(cell_keys)
        self.cells = cell_keys[self.bounds[:-1]]
        self._node_of_cell = self.cells // n_terms
        self.centroids = self._per_cell(values) // self._sizes[self._node_of_cell]

    def squared_distances(self) -> np.ndarray:
        """Return the squared distance from each row to its node's centroid."""
        centroid_sq_norms = np.zeros(len(self._sizes), np.int64)
        np.add.at(
            centroid_sq_norms, self._node_of_cell, self.centroids * self.centroids
        )
        distances = centroid_sq_norms[self.node_of_row]
        differences = self.values * (self.values - 2 * self._per_entry(self.centroids))
        np.add.at(distances, self.rows, differences)
        return distances

    def split(self, distances: np.ndarray) -> "_Level":
        """Bisect each node on its principal axis, using power iteration from its farthest row."""
        is_farthest = self._ranks(-distances) == 0
        projections = is_farthest.astype(float)
        for _ in range(1 + _POWER_ITERATIONS):
            means = np.bincount(self.node_of_row, projections) / self._sizes.clip(1)
            axes = self._per_cell(
                (projections - means[self.node_of_row])[self.rows] * self.values
            )
            projections = np.bincount(
                self.rows, self.values * self._per_entry(axes), len(projections)
            )
        is_upper = 2 * self._ranks(projections) >= self._sizes[self.node_of_row]
        children = 2 * self.node_of_row + is_upper
        # Downcast because NumPy uses radix sort for small integer types.
        sort_keys = children.astype(np.min_scalar_type(children.max()))
        order = sort_keys[self.rows].argsort(kind="stable")
        entries = (column[order] for column in (self.rows, self._terms, self.values))
        return _Level(children, *entries, self._n_terms)

    def _ranks(self, values: np.ndarray) -> np.ndarray:
        """Return each row's zero-based rank within its node, ordered by ``values``."""
        ranks = np.empty(len(values), np.int64)
        ranks[np.lexsort((values, self.node_of_row))] = expand_counts(self._sizes)[1]
        return ranks

    def _per_cell(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.bounds[:-1])

    def _per_entry(self, cell_values: np.ndarray) -> np.ndarray:
        return cell_values.repeat(np.diff(self.bounds))


def _split_frontier(frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the frontier into each query's nodes with the highest upper bounds and the rest."""
    query, _, bound = frontier
    frontier = frontier[:, np.lexsort((-bound, query))]
    sizes = np.diff(run_boundaries(frontier[0]))
    group, rank = expand_counts(sizes)
    is_selected = rank < np.maximum(sizes * _OPENED_SHARE, _MIN_OPENED)[group]
    return frontier[:, is_selected], frontier[:, ~is_selected]


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.ceil(np.sqrt(squares)).astype(np.int64)
    return roots + (roots * roots < squares)
