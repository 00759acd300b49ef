"""Wu-Manber (1994) multi-pattern string search, run by a single task over a batch of texts."""

from collections.abc import Iterator

import numpy as np

from homesift.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    expand_counts,
    iter_weighted_slices,
)

# The text is split into lanes of this length, whose cursors advance in one vectorized step.
_LANE_BYTES = 256
_COMPARE_BATCH_SIZE = 1 << 18
# The shortest pattern limits the maximum shift, so each length range gets its own tables.
_LENGTH_CLASSES = [8, 16, 32]
_MAX_WIDTH = 255
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

Occurrences = tuple[np.ndarray, np.ndarray]


class PatternSet:
    """Search patterns defined by ``starts`` and ``lengths`` within a single byte buffer."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray) -> None:
        self._padded = np.frombuffer(data + bytes(8), np.uint8)
        self._starts, self._lengths = starts, lengths
        length_classes = np.digitize(lengths, _LENGTH_CLASSES)
        self._tables = [
            _WuManberTables(
                self._words,
                starts,
                lengths,
                np.flatnonzero(length_classes == length_class),
            )
            for length_class in np.unique(length_classes)
        ]

    @property
    def _words(self) -> np.ndarray:
        """Return a view like ``sliding_uint64``. As an attribute it would serialize at 8x size."""
        return np.ndarray((len(self._padded) - 8,), "<u8", self._padded, strides=(1,))

    def search(self, text: bytes) -> Iterator[Occurrences]:
        """Yield the position and pattern ID of every match, in batches of bounded size."""
        words = sliding_uint64(text)
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(words):
                yield self._confirmed(words, positions, pattern_ids)

    def _confirmed(
        self, words: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> Occurrences:
        """Return the candidates that match their pattern, comparing eight bytes at a time."""
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = positions + lengths <= len(words)
        active, offset = is_match.nonzero()[0], 0
        while len(active):
            remaining = lengths[active] - offset
            diff_bits = (
                words[positions[active] + offset] ^ self._words[starts[active] + offset]
            )
            is_match[active] = word_matches = (
                diff_bits & _PREFIX_MASKS[np.minimum(remaining, 8)] == 0
            )
            active = active[word_matches & (remaining > 8)]
            offset = offset + 8
        return positions[is_match], pattern_ids[is_match]


class _WuManberTables:
    """Shift table and suffix buckets built from the first ``width`` bytes of the given patterns."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> None:
        self._width = min(int(lengths[pattern_ids].min()), _MAX_WIDTH)
        self._block_bytes = min(8, self._width // 2 + 2, self._width)
        self._last_block = self._width - self._block_bytes
        n_blocks = len(pattern_ids) * (self._last_block + 1)
        self._hash_bits = min(max(n_blocks.bit_length() + 2, 12), 24)

        self._shift = np.full(1 << self._hash_bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shift[self._hash(words[starts[pattern_ids] + offset])] = (
                self._last_block - offset
            )
        suffix_hashes = self._hash(words[starts[pattern_ids] + self._last_block])
        sort_order = suffix_hashes.argsort()
        self._suffixes = suffix_hashes[sort_order]
        self._patterns = pattern_ids[sort_order]

    def candidates(self, words: np.ndarray) -> Iterator[Occurrences]:
        """Yield each zero-shift position paired with every pattern in its suffix bucket."""
        positions = self._stops(words)
        suffix_hashes = self._hash(words[positions + self._last_block])
        bucket_starts = self._suffixes.searchsorted(suffix_hashes)
        bucket_sizes = (
            self._suffixes.searchsorted(suffix_hashes, "right") - bucket_starts
        )
        for batch in iter_weighted_slices(bucket_sizes, _COMPARE_BATCH_SIZE):
            indices, offsets = expand_counts(bucket_sizes[batch])
            yield positions[batch][indices], self._patterns[
                bucket_starts[batch][indices] + offsets
            ]

    def _stops(self, words: np.ndarray) -> np.ndarray:
        n_positions = len(words) - self._width + 1
        cursors = np.arange(0, n_positions, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, n_positions)
        zero_shift_positions = [cursors[:0]]
        last_blocks = words[self._last_block :]
        while len(cursors):
            shifts = self._shift[self._hash(last_blocks[cursors])]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active_lanes = (cursors < lane_ends).nonzero()[0]
            cursors = cursors[active_lanes]
            lane_ends = lane_ends[active_lanes]
        return np.concatenate(zero_shift_positions)

    def _hash(self, words: np.ndarray) -> np.ndarray:
        blocks = words & _PREFIX_MASKS[self._block_bytes]
        return (blocks * GOLDEN_RATIO >> 64 - self._hash_bits).view(np.int64)
