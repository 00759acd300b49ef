"""Test that the suffix array and spill queue give exact results under any memory budget."""

import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from homesift.llm.induced_sorting import sort_suffixes
from homesift.llm.spill import EMPTY, SpillQueue
from tests.llm.corpus import generate_prose

BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([0, 1, 2, 255]), st.sampled_from([1, 1, 1, 2, 9]))
)


@settings(max_examples=150, deadline=None)
@given(
    BYTE_RUNS_STRATEGY,
    st.integers(1, 4),
    st.sampled_from([3, 255]),
    st.sampled_from([4, 32, 10_000]),
)
@example([(7, 300)], 1, 255, 32)
@example([(0, 1), (1, 1)] * 60, 3, 255, 4)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, n_copies, max_prefix, block_size):
    text = b"".join(bytes([symbol]) * length for symbol, length in runs) * n_copies
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]

    result = sort_suffixes(np.frombuffer(text, np.uint8), 256, max_prefix, block_size)
    assert result.order.tolist() == suffix_array
    assert result.common.tolist() == [min(length, max_prefix) for length in lcp_array]


def test_peak_memory_stays_below_result_size_for_100_block_shard():
    text = (generate_prose(Random(1), 7500) * 2).encode()
    tracemalloc.start()
    result = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, 100, block=len(text) // 100
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < result.order.nbytes
    ranks = np.append(result.order.argsort(), -1)
    keys = [(text[start], ranks[start + 1]) for start in result.order]
    assert keys == sorted(set(keys)) and len(keys) == len(text)


@pytest.mark.parametrize("page_keys", [1, 7, 1000])
def test_spill_queue_returns_values_in_key_order(page_keys):
    keys = np.random.default_rng(0).permutation(200)[:150]
    with SpillQueue(page_keys) as queue:
        for batch in np.array_split(keys, 11):
            queue.push(batch, batch * 10)
        values = [int(queue.front(key)[0]) for key in range(200)]
    assert values == [key * 10 if key in keys else EMPTY for key in range(200)]
