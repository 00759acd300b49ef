"""Learned binary codes for vectors, and a multi-index hash table for Hamming radius search."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np

from homesift.llm.arrays import sizes_to_offsets, run_boundaries, expand_counts

WORD_BITS = 64
_ROTATION_ITERATIONS = 50


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes whose Hamming distance falls as the inner product grows.

    Indexed vectors are divided by the maximum norm and given an extra component that puts them on
    the unit sphere; for queries that component is 0. This reduces maximum inner product search to
    nearest neighbour search (Neyshabur and Srebro, 2015). The bits are the signs of the centred
    and rotated vector.
    """

    max_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def learned_from(
        cls, sample: np.ndarray, max_norm: float, n_bits: int, seed: int
    ) -> "Coder":
        """Fit the principal axes, then rotate them to minimise the quantisation error.

        This is iterative quantisation (ITQ; Gong and Lazebnik, 2011).
        """
        lifted = _lift_to_unit_sphere(sample, max_norm)
        centre = lifted.sum(axis=0) / max(len(lifted), 1)
        centred = lifted - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_bits:]
        projected = centred @ axes
        rng = np.random.default_rng(seed)
        rotation = _nearest_rotation(rng.normal(size=(axes.shape[1], n_bits)))
        for _ in range(_ROTATION_ITERATIONS):
            signs = np.where(projected @ rotation > 0, 1.0, -1.0)
            rotation = _nearest_rotation(projected.T @ signs)
        return cls(max_norm, centre, axes @ rotation)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each indexed vector as a row of 64-bit words."""
        return self._codes(_lift_to_unit_sphere(vectors, self.max_norm))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each query vector as a row of 64-bit words."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(5e-324)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)
        return self._codes(np.pad(unit_vectors, [(0, 0), (0, 1)]))

    def _codes(self, lifted: np.ndarray) -> np.ndarray:
        return np.packbits((lifted - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )


def popcount(codes: np.ndarray) -> np.ndarray:
    """Count the set bits in each code."""
    return np.bitwise_count(codes).sum(axis=1, dtype=np.uint16)


class MultiIndex:
    """Multi-index hashing, with one table per code substring (Norouzi, Punjani and Fleet, 2012).

    Substrings are 4 to 16 bits long, sized so that each table has about one bucket per code.
    """

    def __init__(self, codes: np.ndarray) -> None:
        tables_per_word = round(WORD_BITS / min(max(log2(len(codes) + 1), 4), 16))
        bit_offsets = WORD_BITS * np.arange(tables_per_word + 1) // tables_per_word
        self._words = np.arange(codes.shape[1]).repeat(tables_per_word)
        self._shifts = np.tile(bit_offsets[:-1], codes.shape[1])
        self._n_values = np.tile(1 << np.diff(bit_offsets), codes.shape[1])
        # Store all tables' buckets contiguously so a query can probe them in one vectorised lookup.
        self._first_buckets = sizes_to_offsets(self._n_values)

        buckets = (self._substrings(codes) + self._first_buckets[:-1]).ravel()
        self._rows = (buckets.argsort(kind="stable") // len(self._words)).astype(
            np.int32
        )
        self._codes = codes[self._rows]
        self._sizes = np.bincount(buckets, minlength=self._first_buckets[-1])
        self._ends = self._sizes.cumsum()

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the sorted rows within Hamming distance ``radius`` of it.

        The per-table radii, each plus one, sum to more than ``radius``. By the pigeonhole
        principle, every matching row is therefore within the radius of at least one table.
        """
        tables, flip_masks = expand_counts(self._n_values)
        is_probed = np.bitwise_count(flip_masks) <= (radius - tables) // len(
            self._words
        )
        tables = tables[is_probed]
        flip_masks = flip_masks[is_probed]
        bucket_offsets = self._first_buckets[tables]
        for query_idx, substrings in enumerate(self._substrings(queries)):
            entries = self._entries_of(
                bucket_offsets + (substrings.take(tables) ^ flip_masks)
            )
            distances = popcount(self._codes.take(entries, axis=0) ^ queries[query_idx])
            rows = np.sort(self._rows.take(entries.compress(distances <= radius)))
            yield query_idx, rows.take(run_boundaries(rows)[:-1])

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return the substrings as integers, with one row per code and one column per table."""
        return codes.view(np.int64)[:, self._words] >> self._shifts & self._n_values - 1

    def _entries_of(self, buckets: np.ndarray) -> np.ndarray:
        sizes = self._sizes.take(buckets)
        offsets = (self._ends.take(buckets) - sizes.cumsum()).repeat(sizes)
        return offsets + np.arange(len(offsets))


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt((1 - (scaled * scaled).sum(axis=1)).clip(0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
