"""Tests that sketches meet their error bounds and the price index matches a least-squares fit."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from operator import itemgetter

import numpy as np
import pytest

from homesift import schemas
from homesift.analytics import seen_filter, sketches
from homesift.analytics.price_index import price_index
from homesift.queries import market, monitoring
from homesift.queries.statements import load_statement
from homesift.sources.tables import write_table
from tests.helpers import assert_same_rows, create_df, collect_rows, run_duckdb_sql
from tests.plain.crawls import group_rows_by


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_distinct_url_estimates_are_within_five_percent(spark, folder):
    fetches = [
        row
        for row in run_duckdb_sql(load_statement("scan_pages"), folder)
        if row["fetched"]
    ]
    fetches_by_day = group_rows_by(fetches, lambda row: row["fetched_at"].date())
    estimates = collect_rows(monitoring.approx_distinct_urls(spark, folder))
    assert sorted(row["fetch_day"] for row in estimates) == sorted(fetches_by_day)
    for row in estimates:
        for column, window_size in (("urls_day", 1), ("urls_week", 7)):
            window_days = [
                row["fetch_day"] - timedelta(offset) for offset in range(window_size)
            ]
            urls = {
                fetch["url"]
                for day in window_days
                for fetch in fetches_by_day.get(day, [])
            }
            assert row[column] == pytest.approx(len(urls), rel=0.05, abs=2)


def test_most_fetched_urls_are_reported_per_day(spark, folder):
    fetches_by_day = group_rows_by(
        run_duckdb_sql(load_statement("scan_pages"), folder),
        lambda row: row["fetched_at"].date(),
    )
    heavy_hitters = collect_rows(monitoring.approx_most_fetched_urls(spark, folder))
    heavy_hitters = group_rows_by(heavy_hitters, itemgetter("fetch_day"))
    for day, fetches in fetches_by_day.items():
        counts, n_fetches = Counter(row["url"] for row in fetches), len(fetches)
        assert {url for url in counts if counts[url] > 0.02 * n_fetches} <= {
            r["url"] for r in heavy_hitters[day]
        }
        for row in heavy_hitters[day]:
            assert row["n_rows"] == n_fetches
            assert counts[row["url"]] >= 0.01 * n_fetches
            assert abs(row["est_rows"] - counts[row["url"]]) <= math.ceil(
                0.01 * n_fetches
            )


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_size(spark):
    url_expr = "if(id % 1000 < 21, 'often', if(id % 1000 < 30, 'rarely', string(id)))"
    fetches_df = spark.range(400_000).selectExpr(
        f"{url_expr} AS url", "DATE '2025-01-01' AS fetched_at"
    )
    [row] = collect_rows(sketches.find_most_fetched_urls(fetches_df))
    assert (row["url"], row["est_rows"]) == ("often", pytest.approx(8_400, abs=4_000))


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    market_key = itemgetter("transaction", "location")
    ads = [
        ad
        for ad in run_duckdb_sql(load_statement("priced_ads"), folder)
        if ad["location"] is not None
    ]
    ads_by_market = group_rows_by(ads, market_key)
    estimates = collect_rows(market.approx_price_quantiles(spark, folder))
    assert sorted(map(market_key, estimates)) == sorted(ads_by_market)
    for row in estimates:
        prices = np.array([ad["unit_price"] for ad in ads_by_market[market_key(row)]])
        assert row["n_ads"] == len(prices)
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert row[column] in prices
            assert (prices < row[column]).mean() <= quantile + 0.01
            assert (prices <= row[column]).mean() >= quantile - 0.01


def test_seen_filter_has_no_false_negatives(spark, folder):
    seen_urls = {
        row["url"] for row in run_duckdb_sql(load_statement("read_ledger"), folder)
    }
    ad_urls = {
        row["url"]
        for row in run_duckdb_sql(load_statement("scan_pages"), folder)
        if not row["page_no"]
    }
    results = collect_rows(monitoring.approx_seen_filter(spark, folder))
    flagged_urls = {row["url"] for row in results if row["maybe_seen"]}
    assert sorted(row["url"] for row in results) == sorted(ad_urls)
    assert ad_urls & seen_urls <= flagged_urls
    assert len(flagged_urls - seen_urls) <= 0.02 * len(ad_urls - seen_urls)


@pytest.mark.usefixtures("at_any_scale")
def test_stored_seen_filter_uses_under_four_bytes_per_url(spark, tmp_path):
    urls_df = spark.range(200_000).selectExpr("id", "'/ad/' || id AS url")
    seen_df = urls_df.filter("id < 100000")
    filter_df = write_table(
        seen_filter.build_seen_filter(seen_df.union(seen_df)), f"{tmp_path}/summary"
    )
    assert sum(path.stat().st_size for path in tmp_path.glob("summary/*")) < 4 * 100_000
    assert (
        seen_filter.probe_seen_filter(seen_df, filter_df)
        .filter("NOT maybe_seen")
        .isEmpty()
    )
    assert (
        seen_filter.probe_seen_filter(urls_df, filter_df).filter("maybe_seen").count()
        < 100_100
    )


def test_empty_seen_filter_matches_no_urls(spark):
    urls_df = spark.range(50).selectExpr("string(id) AS url")
    results = collect_rows(
        seen_filter.probe_seen_filter(
            urls_df, seen_filter.build_seen_filter(urls_df.limit(0))
        )
    )
    assert [row["maybe_seen"] for row in results] == [False] * 50


def test_price_index_matches_least_squares_fit(spark, data_root):
    ads = run_duckdb_sql(load_statement("priced_ads"), f"{data_root}/sf0.01")
    expected = []
    for transaction in ("Sale", "Rent"):
        transaction_ads = [
            ad
            for ad in ads
            if ad["transaction"] == transaction and ad["location"] is not None
        ]
        month_starts = [
            ad["fetched_at"].date().replace(day=1) for ad in transaction_ads
        ]
        months, month_indices = np.unique(month_starts, return_inverse=True)
        locations, location_indices = np.unique(
            [ad["location"] for ad in transaction_ads], return_inverse=True
        )
        design_matrix = np.hstack(
            [
                np.eye(len(months))[month_indices],
                np.eye(len(locations))[location_indices],
            ]
        )
        effects = np.linalg.lstsq(
            design_matrix, np.log([ad["unit_price"] for ad in transaction_ads])
        )[0]
        expected += [
            {
                "transaction": transaction,
                "month_start": month,
                "n_ads": month_starts.count(month),
                "price_index": 100 * math.exp(effect - effects[0]),
            }
            for month, effect in zip(months, effects)
        ]
    actual_df = market.mix_adjusted_price_index(spark, f"{data_root}/sf0.01")
    assert_same_rows(collect_rows(actual_df), expected)


def test_price_index_covers_only_months_connected_to_base_by_shared_locations(spark):
    prices = [
        ("a", 1, 10),
        ("a", 4, 20),
        ("b", 4, 500),
        ("b", 2, 750),
        ("c", 3, 7),
        ("c", 5, 7),
    ]
    ads = [
        {"location": location, "fetched_at": datetime(2025, month, 9), "price": price}
        for location, month, price in prices
    ]
    ads = [{**ad, "transaction": "Sale"} for ad in ads] + [
        {**ads[1], "transaction": "Rent"}
    ]
    listings = [{**ad, "listing_id": n, "area": 1} for n, ad in enumerate(ads)]
    index_rows = collect_rows(price_index(create_df(spark, schemas.LISTINGS, listings)))
    assert {
        (row["transaction"], row["month_start"]): row["price_index"]
        for row in index_rows
    } == {
        ("Sale", date(2025, 1, 1)): 100,
        ("Sale", date(2025, 2, 1)): pytest.approx(300),
        ("Sale", date(2025, 3, 1)): None,
        ("Sale", date(2025, 4, 1)): pytest.approx(200),
        ("Sale", date(2025, 5, 1)): None,
        ("Rent", date(2025, 4, 1)): 100,
    }
