"""Suffix array and longest-common-prefix (LCP) array of one shard, by external induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with priority queues as in Bingmann, Fischer and
Osipov (2013). A suffix is *L-type* (large) if it sorts after the next suffix, and otherwise
*S-type* (small). An S-type suffix that follows an L-type one is an *LMS* suffix (a seed). Once the
LMS suffixes are sorted, an ascending scan sorts the L-type suffixes and a descending scan the
S-type ones. The LMS suffixes are sorted by recursing on a text with one symbol per LMS suffix.

A scan pops (position, LCP) tuples from a disk-backed queue and pushes the tuples of the preceding
suffixes. It processes all tuples at the front whose order is already final as one batch, and
induces a whole run of equal symbols in one step.

Regardless of shard size, memory holds a fixed number of arrays of at most ``block`` items. Longer
arrays, such as the text, are file-backed and read through the operating system's page cache.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from homesift.llm import spill
from homesift.llm.arrays import run_boundaries, iter_slices, expand_counts

MAX_PREFIX = 255
# Number of items processed at a time, chosen to keep temporary arrays in the CPU cache.
_STRIDE = 1 << 13

ArrayPair = tuple[np.ndarray, np.ndarray]


class SuffixArray(NamedTuple):
    """Suffix start positions in sorted order, and each suffix's LCP with the previous one."""

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    text: np.ndarray, n_symbols: int, max_prefix: int, block: int
) -> SuffixArray:
    """Sort all suffixes of a text of integers below ``n_symbols``.

    The order is exact. LCP values are capped at ``max_prefix``, which is at most ``MAX_PREFIX``.
    """
    if not len(text):
        return SuffixArray(np.zeros(0, np.int32), np.zeros(0, np.uint8))
    level = _Level(text, n_symbols, block)
    lms_batches = _iter_sorted_seeds(
        level, _sort_reduced_text(level, max_prefix), max_prefix
    )
    return _induce(level, lms_batches, max_prefix)


class _Level:
    """The text at one recursion level, with the bucket of each suffix.

    Suffixes share a bucket if they have the same type and start with equally long runs of the same
    symbol. A symbol's L-type suffixes form the *bucket group* ``2 * symbol``, in which longer runs
    sort later. Its S-type suffixes form the next group, in which longer runs sort first.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, block: int) -> None:
        self.text = text
        self.size = len(text)
        self.block = block
        self.stride = min(block, _STRIDE)
        self.index_type = np.int32 if len(text) < 1 << 30 else np.int64
        run_bounds = self.joined(self._run_edges())

        self.longest_run = self.zeros(2 * n_symbols)
        for bounds, groups in self._runs(run_bounds):
            np.maximum.at(self.longest_run, groups, np.diff(bounds))
        self.first_bucket = self.zeros(2 * n_symbols + 1)
        np.cumsum(self.longest_run, dtype=self.index_type, out=self.first_bucket[1:])

        self.bucket = self.zeros(self.size)
        # Length of the run that ends just before each position; negative for S-type runs.
        self.run_before = self.zeros(self.size + 1)
        bucket_sizes = self.zeros(int(self.first_bucket[-1]))
        for bounds, groups in self._runs(run_bounds):
            lengths, is_s_type = np.diff(bounds), groups & 1
            step = 1 - 2 * is_s_type
            run_end_buckets = self.first_bucket.take(groups + is_s_type) - is_s_type
            run_idx = np.arange(len(lengths)).repeat(lengths)
            buckets = (run_end_buckets + step * (bounds[1:] - 1)).take(run_idx)
            buckets -= step.take(run_idx) * np.arange(bounds[0], bounds[-1])
            self.bucket[bounds[0] : bounds[-1]] = buckets
            self.run_before[bounds[1:]] = step * lengths
            np.add.at(bucket_sizes, buckets, self.index_type(1))
        self.first_rank = self.zeros(len(bucket_sizes) + 1)
        np.cumsum(bucket_sizes, dtype=self.index_type, out=self.first_rank[1:])

        self.is_large = spill.joined(self._large_ranks(), bool, block)
        # The end of the text is a sentinel that terminates the last LMS substring.
        self.seeds = self.joined(self._seed_positions(run_bounds))
        self.n_seeds = len(self.seeds) - 1

    def zeros(self, length: int) -> np.ndarray:
        """Allocate a zero-filled array for positions or ranks of this text."""
        return spill.zeros(length, self.index_type, self.block)

    def joined(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate chunks of positions or ranks of this text into one array."""
        return spill.joined(chunks, self.index_type, self.block)

    def _run_edges(self) -> Iterator[np.ndarray]:
        yield np.array([0])
        for chunk in iter_slices(self.size - 1, self.stride):
            yield (self.text[1:][chunk] != self.text[chunk]).nonzero()[
                0
            ] + chunk.start + 1
        yield np.array([self.size])

    def _runs(self, run_bounds: np.ndarray) -> Iterator[ArrayPair]:
        """Yield the boundaries and bucket groups of the runs, about ``stride`` symbols at a time."""
        first = 0
        while first < len(run_bounds) - 1:
            chunk_end = self.index_type(
                min(int(run_bounds[first]) + self.stride, self.size)
            )
            last = int(run_bounds.searchsorted(chunk_end))
            bounds = run_bounds[first : last + 1]
            symbols = self.text.take(bounds, mode="clip").astype(np.int64)
            yield bounds, 2 * symbols[:-1] + (symbols[:-1] < symbols[1:])
            first = last

    def _large_ranks(self) -> Iterator[np.ndarray]:
        for chunk in iter_slices(len(self.longest_run), self.block):
            bounds = self.first_rank[self.first_bucket[chunk.start : chunk.stop + 1]]
            is_l_type = np.arange(chunk.start, chunk.stop) % 2 == 0
            for start in range(bounds[0], bounds[-1], self.block):
                yield is_l_type.repeat(np.diff(bounds.clip(start, start + self.block)))

    def _seed_positions(self, run_bounds: np.ndarray) -> Iterator[np.ndarray]:
        for chunk in iter_slices(len(run_bounds) - 1, self.stride):
            bounds = run_bounds[chunk.start : chunk.stop + 1]
            signed_lengths = self.run_before.take(bounds)
            yield bounds[:-1].compress(
                (signed_lengths[:-1] > 0) & (signed_lengths[1:] < 0)
            )
        yield np.array([self.size])


class _InductionScan:
    """One induction pass over the ranks. A descending pass runs ascending over reversed arrays."""

    def __init__(
        self, level: _Level, queue: spill.SpillQueue, max_prefix: int, direction: int
    ) -> None:
        self._level, self._queue = level, queue
        self._max_prefix = max_prefix
        self._direction = direction
        self._next_key = level.zeros(len(level.first_rank) - 1)
        if direction > 0:
            self._next_key[:] = level.first_rank[:-1]
        else:
            np.subtract(level.size, level.first_rank[1:], out=self._next_key)
        # Dequeued tuples get sequence numbers starting at 1. The arrays track the latest tuple that
        # induced into each bucket, and the latest tuple with an LCP of at most each length.
        self._clock = 1
        self._last_inducer = level.zeros(len(self._next_key) if max_prefix else 0)
        self._last_at_most = np.zeros(MAX_PREFIX + 1, np.int64)

    def enqueue(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Append suffixes to their buckets, in the order given."""
        bucket_order, keys, _, _ = self._claim(positions)
        self._queue.push(
            keys, (positions.astype(np.int64) << 8 | lcp).take(bucket_order)
        )

    def run(self, result: SuffixArray) -> None:
        """Drain the queue into ``result``, inducing from each dequeued suffix."""
        order = result.order[:: self._direction]
        lcp = result.common[:: self._direction]
        is_l_type = self._level.is_large[:: self._direction]
        key = batch_size = 0
        while key < len(order):
            lookahead = min(2 * batch_size + 512, self._level.stride, len(order) - key)
            tuples = self._queue.front(key)[:lookahead]
            # The order is final up to the first rank that this pass has yet to fill.
            is_pending = (tuples < 0) & (
                is_l_type[key : key + len(tuples)] == (self._direction > 0)
            )
            batch_size = int(is_pending.argmax()) or len(tuples)
            batch = slice(key, key + batch_size)
            tuples = tuples[:batch_size]
            # An empty slot has all bits set, so the AND keeps the value from an earlier pass.
            existing = order[batch].astype(np.int64) << 8 | lcp[batch]
            tuples = tuples & (existing | ~(tuples >> 63))
            order[batch], lcp[batch] = positions, batch_lcp = (
                tuples >> 8,
                tuples.astype(np.uint8),
            )
            self.induce_from(positions, batch_lcp)
            key += batch_size

    def induce_from(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Enqueue the runs that precede the given suffixes, which have just been dequeued."""
        lengths = self._level.run_before.take(positions) * self._direction
        inducers = (lengths > 0).nonzero()[0]
        lengths = lengths.take(inducers)
        if len(inducers) > 1 and lengths.sum() > self._level.block:
            middle = inducers[len(inducers) // 2]
            self.induce_from(positions[:middle], lcp[:middle])
            self.induce_from(positions[middle:], lcp[middle:])
            return

        steps_back = np.ones(len(inducers), np.int64)
        if len(long_runs := (lengths > 1).nonzero()[0]):
            run_idx, run_offsets = expand_counts(lengths[long_runs] - 1)
            inducers = np.concatenate([inducers, inducers[long_runs][run_idx]])
            steps_back = np.concatenate([steps_back, run_offsets + 2])
        induced = positions.take(inducers) - steps_back
        bucket_order, keys, buckets, bounds = self._claim(induced)
        tuples = induced.take(bucket_order) << 8
        if self._max_prefix:
            inducer_lcp = self._shared_by_inducers(
                lcp, inducers.take(bucket_order), buckets, bounds
            )
            tuples |= np.minimum(
                inducer_lcp + steps_back.take(bucket_order), self._max_prefix
            )
        self._queue.push(keys, tuples)

    def _claim(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Group suffixes by bucket and assign each the next free key in its bucket.

        Returns the sort order, the keys in that order, and each group's bucket and bounds.
        """
        index_bits = len(positions).bit_length()
        packed_type = (
            np.int32 if len(self._next_key) << index_bits < 1 << 31 else np.int64
        )
        indices = np.arange(len(positions), dtype=packed_type)
        packed = (
            self._level.bucket.take(positions).astype(packed_type) << index_bits
            | indices
        )
        packed.sort()
        bucket_order = (packed & (1 << index_bits) - 1).astype(np.int64)
        buckets = packed >> index_bits
        bounds = run_boundaries(buckets)
        buckets = buckets.take(bounds[:-1]).astype(np.int64)
        sizes = bounds[1:] - bounds[:-1]
        first_keys = self._next_key.take(buckets)
        self._next_key[buckets] = first_keys + sizes
        return (
            bucket_order,
            (first_keys - bounds[:-1]).repeat(sizes) + indices,
            buckets,
            bounds,
        )

    def _shared_by_inducers(
        self,
        lcp: np.ndarray,
        inducers: np.ndarray,
        buckets: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return each inducer's LCP with the previous inducer of the same bucket, or -1 if none.

        This is the range minimum over the LCP values of the tuples dequeued between the two.
        """
        inducer_lcp = np.empty(len(inducers), np.int64)
        padded = np.concatenate([lcp, lcp[:1]])
        inducer_lcp[1:] = np.minimum.reduceat(padded, inducers + 1)[:-1]

        previous = self._last_inducer[buckets]
        min_before_batch = self._last_at_most.searchsorted(previous, "right")
        min_within_batch = np.minimum.accumulate(padded)[inducers[bounds[:-1]]]
        inducer_lcp[bounds[:-1]] = np.where(
            previous, np.minimum(min_before_batch, min_within_batch), -1
        )

        self._last_inducer[buckets] = self._clock + inducers[bounds[1:] - 1]
        np.maximum.at(
            self._last_at_most, lcp, np.arange(self._clock, self._clock + len(lcp))
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._clock += len(lcp)
        return inducer_lcp


def _induce(
    level: _Level, lms_batches: Iterable[ArrayPair], max_prefix: int
) -> SuffixArray:
    """Induce the order of all suffixes from the order of the LMS suffixes."""
    lcp_buffer = spill.zeros(level.size + 1, np.uint8, level.block)
    result = SuffixArray(level.zeros(level.size), lcp_buffer)
    result.common.fill(MAX_PREFIX)
    keys_per_page = min(level.block, level.size)

    with spill.SpillQueue(keys_per_page) as queue:
        ascending_scan = _InductionScan(level, queue, max_prefix, direction=1)
        for positions, lcp in lms_batches:
            ascending_scan.enqueue(positions, lcp)
        # The empty suffix sorts before all others.
        ascending_scan.induce_from(np.array([level.size]), np.zeros(1, np.uint8))
        ascending_scan.run(result)

    # The LCP of a symbol's last L-type suffix and its first S-type one is the shorter of their runs.
    for chunk in iter_slices(len(level.longest_run) // 2, level.block):
        shorter_run = np.minimum(
            level.longest_run[::2][chunk], level.longest_run[1::2][chunk]
        )
        first_s_ranks = level.first_rank[level.first_bucket[1::2][chunk]]
        result.common[first_s_ranks] = np.minimum(shorter_run, max_prefix)

    with spill.SpillQueue(keys_per_page) as queue:
        _InductionScan(level, queue, max_prefix, direction=-1).run(result)
    result.common[0] = 0
    return SuffixArray(result.order, result.common[:-1])


def _sort_reduced_text(level: _Level, max_prefix: int) -> SuffixArray:
    """Build the suffix array of the reduced text, which has one name per LMS substring.

    Names are dense ranks: equal substrings share a name, and names follow the substrings' order.
    """
    names = (
        _name_substrings_by_radix(level)
        if level.n_seeds <= level.block
        else _name_substrings_by_induction(level)
    )
    n_names = int(names.max(initial=-1)) + 1
    if n_names < level.n_seeds:
        return sort_suffixes(names, n_names, max_prefix, level.block)
    order = level.zeros(level.n_seeds)
    for chunk in iter_slices(level.n_seeds, level.stride):
        order[names[chunk]] = np.arange(chunk.start, chunk.stop)
    return SuffixArray(order, spill.zeros(level.n_seeds, np.uint8, level.block))


def _name_substrings_by_induction(level: _Level) -> np.ndarray:
    """Name any number of LMS substrings, sorting them by inducing from the unsorted LMS suffixes."""
    chunks = list(iter_slices(level.n_seeds, level.stride))
    lms_id_at = level.zeros(level.size)
    for chunk in chunks:
        lms_id_at[level.seeds[chunk]] = np.arange(chunk.start, chunk.stop) + 1
    unsorted_batches = ((level.seeds[chunk], np.zeros(1, np.uint8)) for chunk in chunks)
    induced_order = _induce(level, unsorted_batches, max_prefix=0).order
    id_chunks = (
        lms_id_at[induced_order[chunk]]
        for chunk in iter_slices(level.size, level.stride)
    )
    substring_order = level.joined(ids[ids > 0] - 1 for ids in id_chunks)

    names, last_name = level.zeros(level.n_seeds), 0
    for chunk in iter_slices(level.n_seeds - 1, level.stride):
        left = substring_order[chunk]
        right = substring_order[1:][chunk]
        a, b = level.seeds[left], level.seeds[right]
        length = level.seeds[1:][left] - a + 1
        limits = np.where(length == level.seeds[1:][right] - b + 1, length, 0)
        new_names = last_name + np.cumsum(
            _common_prefix_lengths(level.text, a, b, limits) < length
        )
        names[right], last_name = new_names, int(new_names[-1])
    return names


def _name_substrings_by_radix(level: _Level) -> np.ndarray:
    """Name LMS substrings that fit in memory by radix sorting them one machine word at a time."""
    symbol_bits = (len(level.longest_run) // 2 + 1).bit_length()
    ranks = np.zeros(level.n_seeds, np.int64)
    tied, depth = np.arange(level.n_seeds), 0
    while len(tied):
        symbols_per_key = (
            63 - (level.n_seeds.bit_length() if depth else 0)
        ) // symbol_bits
        keys = ranks.take(tied)
        for chunk in iter_slices(len(tied), level.stride):
            starts = level.seeds.take(tied[chunk]).astype(np.int64) + depth
            ends = level.seeds[1:].take(tied[chunk])
            for offset in range(symbols_per_key):
                positions = starts + offset
                # The end of the text sorts first. A substring's end sorts last, as it is S-type.
                symbols = (level.text.take(positions, mode="clip") + np.int64(1)) * (
                    positions < level.size
                )
                padding = (ends - positions) >> 63 & (1 << symbol_bits) - 1
                keys[chunk] = keys[chunk] << symbol_bits | symbols | padding
        order = keys.argsort()
        tied = tied.take(order)
        keys = keys.take(order)
        depth = depth + symbols_per_key
        bounds = run_boundaries(keys)
        group_heads = tied.take(bounds[:-1])
        sizes = np.diff(bounds)
        rank_bounds = run_boundaries(ranks.take(group_heads))
        new_ranks = (
            ranks.take(group_heads)
            + bounds[:-1]
            - bounds[rank_bounds[:-1]].repeat(np.diff(rank_bounds))
        )
        ranks[tied] = new_ranks.repeat(sizes)
        has_more = (
            level.seeds.take(group_heads) + depth
            <= level.seeds[1:].take(group_heads) + 1
        )
        tied = tied[((sizes > 1) & has_more).repeat(sizes)]
    is_used = np.zeros(level.n_seeds, bool)
    is_used[ranks] = True
    return (is_used.cumsum(dtype=level.index_type) - 1).take(ranks)


def _iter_sorted_seeds(
    level: _Level, reduced: SuffixArray, max_prefix: int
) -> Iterator[ArrayPair]:
    """Yield the sorted LMS positions, with their LCP values converted from names to symbols."""
    last_position = np.array([level.size])
    for chunk in iter_slices(level.n_seeds, level.stride):
        lms_idx = reduced.order[chunk].astype(np.int64)
        positions = level.seeds.take(lms_idx).astype(np.int64)
        previous = np.concatenate([last_position, positions[:-1]])
        last_position = positions[-1:]
        lcp = level.seeds.take(lms_idx + reduced.common[chunk]) - positions
        lcp += _common_prefix_lengths(
            level.text, previous + lcp, positions + lcp, max_prefix - lcp
        )
        # A symbol's first LMS suffix follows that symbol's L-type suffix with the longest run.
        symbol_starts = (lcp == 0).nonzero()[0]
        l_groups = 2 * level.text[positions[symbol_starts]].astype(np.int64)
        run_lengths = (
            level.first_bucket[l_groups + 2] - level.bucket[positions[symbol_starts]]
        )
        lcp[symbol_starts] = np.minimum(level.longest_run[l_groups], run_lengths)
        yield positions, np.minimum(lcp, max_prefix)


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of the suffixes starting at ``a`` and ``b``, capped at ``limits``."""
    limits = np.minimum(limits, len(text) - np.maximum(a, b))
    lcp = np.zeros(len(a), np.int64)
    active, length = (limits > 0).nonzero()[0], 0
    while len(active):
        shifted_text = text[length:]
        active = active.compress(
            shifted_text.take(a.take(active)) == shifted_text.take(b.take(active))
        )
        length += 1
        lcp[active] = length
        active = active.compress(limits.take(active) > length)
    return lcp
