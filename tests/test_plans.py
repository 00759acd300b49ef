"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from homesift.analytics.market import find_cheapest_offers
from homesift.operators import discovery, merging, skew
from homesift.operators.cleaning import clean_offers, validate
from homesift.operators.components import compute_component_labels
from homesift.operators.discovery import attach_pages
from homesift.operators.extraction import (
    extract_ad_attributes,
    extract_page_links,
    parse_ads,
)
from homesift.operators.history import build_page_versions
from homesift.operators.merging import find_new_ads
from homesift.operators.pages import filter_index_pages
from homesift.operators.skew import (
    BROADCAST_BYTES,
    materialize_with_stats,
    prefilter_history,
)
from homesift.plans.archive import write_by_page_kind
from homesift.plans.merge import deduplicate_stored_listings
from homesift.sources.listing_store import LISTINGS
from homesift.sources.snapshots import read_snapshots
from homesift.sources.store import Store, Table
from homesift.sources.tables import InputTables
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    collect_sorted_column,
    create_df,
    override_spark_conf,
)


@pytest.fixture
def tables(spark, data_root):
    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        yield InputTables(spark, f"{data_root}/sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles_with_column(column: str, plan: str) -> int:
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE
    )
    assert shuffle_inputs, "the plan has no shuffle at all"
    return sum(f"{column}#" in columns for columns in shuffle_inputs)


def test_parsing_and_cleaning_run_in_single_jvm_pass(tables, plan_of):
    parsed_df = parse_ads(tables.page_snapshots())
    plan = plan_of(clean_offers(validate(parsed_df)))
    assert not re.search(
        r"^\(\d+\) \w*(Exchange|Python|Pandas|Arrow)", plan, re.MULTILINE
    )
    assert plan.count("title|value") == plan_of(parsed_df).count("title|value") > 0


@pytest.mark.parametrize("extract", [extract_page_links, extract_ad_attributes])
def test_extraction_does_not_shuffle_html(tables, plan_of, extract):
    assert (
        count_shuffles_with_column("html", plan_of(extract(tables.page_snapshots())))
        == 0
    )


def test_attach_pages_shuffles_best_snapshot_per_url_once(tables, plan_of):
    links = materialize_with_stats(tables.url_ledger().select("url").distinct())
    plan = plan_of(attach_pages(links, tables.page_snapshots()))
    assert count_shuffles_with_column("html", plan) == 1
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("limit", ["60000", "15000"])
def test_attach_pages_above_broadcast_limit_shuffles_only_matching_html(
    spark, tmp_path, plan_of, monkeypatch, limit
):
    fetch_exprs = (
        "id crawl_id",
        "'/ad/' || id % 40000 url",
        "if(id % 7 = 0, 404, 200) status",
    )
    body_exprs = ("'body ' || id AS html", "TIMESTAMP_NTZ '2025-01-01' AS fetched_at")
    spark.range(0, 140_000, 1, 4).selectExpr(*fetch_exprs, *body_exprs).write.parquet(
        f"{tmp_path}/pages"
    )
    snapshots_df = read_snapshots(spark, f"{tmp_path}/pages")
    urls_df = spark.range(-50, 40_000, 10).selectExpr("'/ad/' || id AS url")
    expected = sorted(
        attach_pages(materialize_with_stats(urls_df), snapshots_df).collect()
    )

    plans = []
    shuffled_dfs = []
    original_saved = skew.saved
    original_best_snapshot = discovery.best_snapshot
    monkeypatch.setattr(
        skew, "saved", lambda df: plans.append(plan_of(df)) or original_saved(df)
    )
    monkeypatch.setattr(
        discovery,
        "best_snapshot",
        lambda *args: shuffled_dfs.append(args[0]) or original_best_snapshot(*args),
    )
    with override_spark_conf(spark, {BROADCAST_BYTES: limit}):
        assert (
            sorted(
                attach_pages(materialize_with_stats(urls_df), snapshots_df).collect()
            )
            == expected
        )
    assert count_shuffles_with_column("html", "".join(plans)) == 0
    assert shuffled_dfs[-1].count() == 4000


def test_attach_pages_does_not_sort_html_selected_by_key(spark, tmp_path, plan_of):
    fetch_exprs = ("id % 6000 crawl_id", "'/ad/' || id % 2000 url", "200 status")
    body_exprs = (
        "'body ' || id % 6000 AS html",
        "TIMESTAMP_NTZ '2025-01-01' AS fetched_at",
    )
    spark.range(0, 9000, 1, 2).selectExpr(*fetch_exprs, *body_exprs).write.parquet(
        f"{tmp_path}/pages"
    )
    snapshots_df = read_snapshots(spark, f"{tmp_path}/pages")
    urls_df = spark.range(-50, 2000, 2).selectExpr("'/ad/' || id AS url")
    expected_df = attach_pages(
        materialize_with_stats(urls_df), snapshots_df, how="inner"
    )

    with override_spark_conf(spark, {BROADCAST_BYTES: "15000"}):
        actual_df = attach_pages(
            materialize_with_stats(urls_df), snapshots_df, how="inner"
        )
    plan = plan_of(actual_df)
    assert not re.search(r"^\(\d+\) Sort\nInput .*html#", plan, re.MULTILINE)
    assert count_shuffles_with_column("html", plan) == 1
    assert sorted(actual_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_merge_reads_only_history_keys_and_shuffles_batch_once(tables, plan_of):
    batch_df = clean_offers(validate(tables.raw_listings()))
    plan = plan_of(find_new_ads(batch_df, ["record_id"], tables.listings()))
    assert "ReadSchema: struct<listing_id:bigint,url:string,code:string>" in plan
    assert count_shuffles_with_column("description", plan) == 1


@pytest.mark.parametrize("limit, n_shuffled", [("1000", 6), ("-1", 9)])
def test_deduplication_shuffles_only_duplicates_when_keys_fit_broadcast(
    spark, tmp_path, monkeypatch, limit, n_shuffled
):
    ads = [
        {"code": "A"},
        {"code": "B"},
        {"code": "A"},
        {"url": "A"},
        {"url": "A"},
        {},
        {},
        {},
    ]
    rows = [{**ad, "listing_id": listing_id} for listing_id, ad in enumerate(ads)]
    store = Store(spark, str(tmp_path))
    store.add(LISTINGS, create_df(spark, LISTINGS.schema, [*reversed(rows), rows[-1]]))

    shuffled_dfs = []
    original_first_per_key = merging.first_per_key
    monkeypatch.setattr(
        merging,
        "first_per_key",
        lambda *args: shuffled_dfs.append(args[0]) or original_first_per_key(*args),
    )
    with override_spark_conf(spark, {BROADCAST_BYTES: limit}):
        deduplicate_stored_listings(store)
    assert collect_sorted_column(store.read(LISTINGS), "listing_id") == [
        0,
        1,
        3,
        5,
        6,
        7,
    ]
    assert [df.count() for df in shuffled_dfs] == [n_shuffled]


def test_reports_limit_groups_before_shuffle_and_prune_description(tables, plan_of):
    plan = plan_of(find_cheapest_offers(tables.listings()))
    assert "row_number(), 1, Partial" in plan
    assert "row_number(), 5, Partial" in plan
    assert "description" not in plan


def test_batch_above_broadcast_limit_prefilters_history_at_scan(spark, tables, plan_of):
    with override_spark_conf(spark, {BROADCAST_BYTES: "1000"}):
        batch = materialize_with_stats(tables.url_ledger().select("url"))
        plan = plan_of(prefilter_history(tables.page_snapshots(), batch, ["url"]))
    assert not batch.fits_broadcast
    assert "BroadcastHashJoin" in plan
    assert count_shuffles_with_column("html", plan) == 0


def test_batch_key_range_is_pushed_down_to_history_scan(spark, tables, plan_of):
    batch = materialize_with_stats(
        spark.range(5, 8).toDF("crawl_id"), span_of="crawl_id"
    )
    snapshots_df = read_snapshots(spark, tables.path("page_snapshots"))
    plan = plan_of(prefilter_history(snapshots_df, batch, ["crawl_id"]).select("url"))
    assert "html" not in plan
    assert "GreaterThanOrEqual(crawl_id,5), LessThanOrEqual(crawl_id,7)" in plan


def list_operators_above_scans(plan: str) -> list[str]:
    """Return the plan's operator names in pre-order (parents before children)."""
    return re.findall(r"- (?:\* )?(\w+)", plan.partition("\n\n")[0])


def test_index_page_filter_uses_predicate_pushdown_and_partition_pruning(
    spark, tables, plan_of, tmp_path
):
    plan = plan_of(filter_index_pages(tables.page_snapshots()))
    assert re.search(
        r"PushedFilters: .*StringContains\(url,/category/katoikies\)", plan
    )

    write_by_page_kind(tables.page_snapshots(), str(tmp_path))
    pages_df = filter_index_pages(read_snapshots(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*page_kind#\d+ = index", plan_of(pages_df))
    assert pages_df.count() == filter_index_pages(tables.page_snapshots()).count() > 0


@pytest.mark.parametrize("limit", ["100000", "1000"])
def test_upsert_filters_layers_before_shuffle(spark, plan_of, tmp_path, limit):
    store = Store(spark, str(tmp_path))
    table = Table("t", {"id": "bigint", "v": "int"}, ["id"])
    for layer in range(3):
        store.add(
            table, spark.range(10 * layer, 1000).selectExpr("id", f"{layer} AS v")
        )
    with override_spark_conf(spark, {BROADCAST_BYTES: limit}):
        matching_df = store.read_matching(
            table, materialize_with_stats(spark.range(40))
        )
    operators = list_operators_above_scans(plan_of(matching_df))
    assert (
        "BroadcastHashJoin"
        in operators[operators.index("Exchange") : operators.index("Scan")]
    )
    assert collect_sorted_column(matching_df, "v") == [0] * 10 + [1] * 10 + [2] * 20


def test_page_versions_filters_html_before_shuffle(spark, data_root, plan_of):
    plan = plan_of(
        build_page_versions(InputTables(spark, f"{data_root}/sf0.001").page_snapshots())
    )
    # Operators are numbered from the scan upwards.
    [semi_join_id] = re.findall(
        r"BroadcastHashJoin LeftSemi BuildRight \((\d+)\)", plan
    )
    [scan_id] = re.findall(r"Scan parquet +\((\d+)\)", plan)
    exchange_ids = map(int, re.findall(r" Exchange \((\d+)\)", plan))
    assert min(node_id for node_id in exchange_ids if node_id > int(scan_id)) > int(
        semi_join_id
    )


def test_connected_components_avoid_python_udfs_and_single_partition(
    spark, plan_of, monkeypatch
):
    plans, original_saved = [], skew.saved
    monkeypatch.setattr(
        skew, "saved", lambda df: plans.append(plan_of(df)) or original_saved(df)
    )
    compute_component_labels(spark.range(3).selectExpr("id AS a", "id + 1 AS b"))
    assert plans
    assert not re.search(
        r"Python|Pandas|Arrow|SinglePartition|Arguments: 1\n", "".join(plans)
    )
