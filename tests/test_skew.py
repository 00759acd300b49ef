"""Tests that skew-handling operators return exact results and distribute hot keys across tasks."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random
from statistics import median

import pytest

from homesift.operators.components import with_components
from homesift.operators.medians import compute_grouped_medians
from homesift.operators.sequences import prepare_ordered_rows, with_streaks
from homesift.operators.skew import (
    BROADCAST_BYTES,
    KEY_HASH,
    HotKeys,
    lookup_join,
    get_candidate_keys,
    materialize_with_stats,
    prefilter_history,
    salted_join,
    saved,
)
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    collect_sorted_column,
    create_df,
    collect_rows,
    override_spark_conf,
)


def make_skewed_df(spark, n_rows=3000):
    """Return a DataFrame in which two thirds of the rows have key 0."""
    return spark.range(0, n_rows, 1, 30).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )


def test_table_fits_broadcast_only_within_byte_limit(spark):
    with override_spark_conf(spark, {BROADCAST_BYTES: "1000"}):
        assert materialize_with_stats(
            spark.range(2).selectExpr("'short' AS text")
        ).fits_broadcast
        assert not materialize_with_stats(
            spark.range(2).selectExpr("space(600) AS text")
        ).fits_broadcast
        assert not materialize_with_stats(
            spark.range(2).selectExpr("array(space(600)) AS texts")
        ).fits_broadcast


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 900, 2).selectExpr("int(id) AS key", "-id AS v")
    joined_df = lookup_join(
        df, materialize_with_stats(lookup_df, span_of="key"), ["key"], how
    )
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize(
    ("limit", "most_passed"), [(10**5, 3_500), (4_000, 20_000), (0, 100_000)]
)
def test_prefilter_has_no_false_negatives_at_any_broadcast_limit(
    spark, limit, most_passed
):
    history_df = spark.range(100_000).selectExpr("id", "'/ad/' || id AS url")
    with override_spark_conf(spark, {BROADCAST_BYTES: str(limit)}):
        batch = materialize_with_stats(history_df.filter("id < 3000").select("url"))
        filtered_df = prefilter_history(history_df, batch, ["url"])
        assert filtered_df.columns == history_df.columns
        assert (
            filtered_df.filter("id < 3000").count()
            == 3000
            <= filtered_df.count()
            <= most_passed
        )
        assert lookup_join(history_df, batch, ["url"]).count() == 3000


@pytest.mark.parametrize("stored_hash", [[], [f"xxhash64(url) AS {KEY_HASH}"]])
def test_candidate_keys_prune_history_when_batch_exceeds_single_filter_capacity(
    spark, stored_hash
):
    urls_df = spark.range(100_000).selectExpr("id", "'/ad/' || id AS url")
    with override_spark_conf(spark, {BROADCAST_BYTES: "1500"}):
        batch = materialize_with_stats(urls_df.filter("id < 3000").select("url"))
        history_df = urls_df.selectExpr("url", *stored_hash)
        candidate_urls = collect_sorted_column(
            get_candidate_keys(history_df, batch, ["url"]), "url"
        )
    assert set(candidate_urls) >= {f"/ad/{n}" for n in range(3000)}
    assert len(candidate_urls) < 9000


def test_materialized_iterative_joins_do_not_inflate_size_estimate(spark, capsys):
    df = spark.range(0, 5, 1, 1)
    for _ in range(6):
        df = saved(df.join(df, "id", "left").join(df, "id", "left"))
    df.explain("cost")
    assert "E+" not in capsys.readouterr().out
    assert collect_sorted_column(df, "id") == list(range(5))


def test_all_hot_keys_are_split_regardless_of_count(spark):
    df = spark.range(90_000).selectExpr("nullif(id % 30000, 0) AS key")
    task_counts_df = HotKeys(df, ["key"], rows_per_task=2).with_task_counts(df)
    assert task_counts_df.selectExpr("min(_n_tasks)", "count(*)").first() == (2, 90_000)


def test_prefilter_matches_int_and_bigint_keys(spark):
    with override_spark_conf(spark, {BROADCAST_BYTES: "1000"}):
        batch = materialize_with_stats(spark.range(50).selectExpr("int(id) AS id"))
        assert not batch.fits_broadcast
        assert prefilter_history(spark.range(50), batch, ["id"]).count() == 50


def test_salted_join_distributes_hot_key_across_partitions(spark):
    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        joined_df = salted_join(
            make_skewed_df(spark), spark.range(3000).toDF("key"), ["key"]
        )
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id()").collect()
        )
    assert sum(partition_sizes.values()) == 3000
    assert max(partition_sizes.values()) < 1500


def test_ordered_slices_split_hot_key(spark):
    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        sliced_df = prepare_ordered_rows(make_skewed_df(spark), ["key"], ["id"]).sliced
    assert max(Counter(sliced_df.select("key", "_slice").collect()).values()) < 1000


@pytest.mark.usefixtures("at_any_scale")
def test_streaks_and_previous_values_propagate_across_slices(spark):
    rng = Random(1)
    values = [
        v for _ in range(12) for v in [rng.choice([None, 1, 2])] * rng.choice([1, 90])
    ]
    rows = [
        {"key": key, "at": i, "value": v} for key in "ab" for i, v in enumerate(values)
    ]
    rows = create_df(spark, {"key": "string", "at": "int", "value": "int"}, rows)

    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "23"}):
        streak_rows = collect_rows(
            with_streaks(rows, ["key"], ["at"], ["value"]).sort("key", "at")
        )
        lagged_rows = (
            prepare_ordered_rows(rows, ["key"], ["at"])
            .with_previous("before", "value")
            .rows
        )
        lagged_rows = collect_rows(lagged_rows.sort("key", "at"))

    streak_ids = [
        streak_id
        for streak_id, (_, streak) in enumerate(groupby(values), start=1)
        for _ in streak
    ]
    forward_filled = accumulate(values, lambda acc, value: value or acc)
    assert [row["stretch_no"] for row in streak_rows] == streak_ids * 2
    assert [row["before"] for row in lagged_rows] == [None, *forward_filled][:-1] * 2


@pytest.mark.usefixtures("at_any_scale")
def test_medians_are_exact_for_any_group_size_and_distribution(spark):
    rng = Random(2)
    groups = {
        None: [rng.lognormvariate(0, 3) for _ in range(150_000)],
        "odd": [rng.random() for _ in range(100_001)],
        "two values": [1.0, 1e9] * 500,
        "just hot": [float(n * n) for n in range(26)],
        "one": [-3.0],
    }
    rows = [
        {"key": key, "value": v}
        for key, values in groups.items()
        for v in [*values, None]
    ]
    rows = create_df(spark, {"key": "string", "value": "double"}, rows)
    actual = dict(
        map(
            tuple, compute_grouped_medians(rows, ["key"], {"middle": "value"}).collect()
        )
    )
    assert actual == {key: median(values) for key, values in groups.items()}


@pytest.mark.usefixtures("at_any_scale")
def test_connected_components_handle_long_chain_star_and_isolated_nodes(spark):
    chain = Random(3).sample(range(-200, 200), 400)
    star = list(range(1000, 1300))
    edges = [
        *zip(chain, chain[1:]),
        *((1150, leaf) for leaf in star),
        (2000, 2001),
        (2001, 2000),
    ]
    edges = create_df(
        spark, {"a": "bigint", "b": "bigint"}, ({"a": a, "b": b} for a, b in edges)
    )
    expected = [sorted(chain), star, [2000, 2001], [3000]]
    nodes_df = create_df(
        spark,
        {"id": "bigint"},
        ({"id": node} for component in expected for node in component),
    )

    actual = {}
    for row in with_components(nodes_df, "id", edges).collect():
        actual.setdefault(row.component, []).append(row.id)
    assert sorted(map(sorted, actual.values())) == expected
