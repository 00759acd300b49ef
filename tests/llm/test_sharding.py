"""Tests that the shuffle is a deterministic permutation and that shards are balanced and contiguous."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from homesift.llm.sharding import FeistelPermutation, with_shards, write_shards
from homesift.operators.skew import ROWS_PER_TASK
from tests.helpers import collect_rows, override_spark_conf
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents_df,
    with_clashing_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    row_numbers = np.arange(size)
    positions = permutation.positions_of(row_numbers)
    assert sorted(positions) == list(row_numbers)
    assert list(permutation.rows_at(positions)) == list(row_numbers)


def test_permutation_supports_random_access_over_a_trillion_rows():
    permutation = FeistelPermutation(10**12)
    row_numbers = np.array([0, 10**12 - 1])
    assert list(permutation.rows_at(permutation.positions_of(row_numbers))) == list(
        row_numbers
    )
    with pytest.raises(ValueError):
        permutation.positions_of(row_numbers + 1)


def test_shuffle_is_uncorrelated_with_input_order_and_other_seeds():
    row_numbers = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(row_numbers), seed).positions_of(row_numbers)
        for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [row_numbers, positions_a, positions_b, np.roll(positions_a, 1)]
    ) - np.eye(4)
    assert abs(correlations).max() < 0.03


@pytest.mark.usefixtures("at_any_scale")
def test_shard_assignment_depends_only_on_id_order(spark):
    ids = list(range(-300, 700, 3))
    positions = [
        plain.get_shuffled_position(row_no, len(ids), seed=5)
        for row_no in range(len(ids))
    ]
    docs = make_documents_df(spark, {doc_id: "copy" for doc_id in reversed(ids)})
    actual = (
        with_shards(docs, 7, seed=5)
        .sort("doc_id")
        .select("row_no", "slot", "shard")
        .collect()
    )
    assert actual == [
        (row_no, *divmod(position, 7)) for row_no, position in enumerate(positions)
    ]


def test_skewed_rows_get_same_numbering_when_split_across_tasks(spark):
    docs = spark.range(3000).selectExpr(
        "if(id < 1000, id DIV 2, NULL) AS doc_id",
        "string(NULL) AS text",
        "id % 3 AS source",
    )
    expected = Counter(with_shards(docs, 7).collect())
    settings = {
        ROWS_PER_TASK: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, settings):
        actual = (
            with_shards(docs, 7)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert Counter(row[:-1] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 2000


@pytest.mark.usefixtures("at_any_scale")
def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = (
        [(None, None)] * 3
        + [(1, "a")] * 3
        + [(1, "b"), (2, ""), (3, "long " * 1_000_000)]
    )
    actual = collect_rows(
        with_shards(with_clashing_columns(make_documents_df(spark, rows)), 4)
    )
    assert_clashing_columns_preserved(actual, "Shard")
    assert sorted(row["slot"] * 4 + row["shard"] for row in actual) == list(range(9))
    ordered_ids = [
        row["doc_id"] for row in sorted(actual, key=lambda row: row["row_no"])
    ]
    assert ordered_ids == [1, 1, 1, 1, 2, 3, None, None, None]


def test_handles_empty_input(spark):
    assert collect_rows(with_shards(make_documents_df(spark, {}), 4)) == []


@pytest.mark.usefixtures("at_any_scale")
def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        with_shards(make_documents_df(spark, dict.fromkeys(range(90), "a")), 3),
        f"{tmp_path}/out",
    )
    for shard in range(3):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        assert [
            slot.as_py() for f in files for slot in pq.read_table(f)["slot"]
        ] == list(range(30))
