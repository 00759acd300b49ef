"""Tests for page classification, crawl pagination and ad page parsing."""

from dataclasses import replace

import pytest

from homesift import schemas
from homesift.functions.urls import parse_index_page_no
from homesift.operators.discovery import compute_coverage
from homesift.operators.extraction import parse_ads
from homesift.operators.pages import build_index_requests
from homesift.site_profile import DEFAULT_SITE
from tests.helpers import collect_sorted_column, evaluate_expr, create_df, collect_rows
from tests.site import CRAWL_START_TIME, make_index_page, make_snapshot, table


def test_index_page_requires_index_path_and_positive_page_number(spark):
    index_url = "https://ads.example/category/katoikies"
    cases = {
        f"{index_url}?pref=1&page=2&ads-per-page=100": 2,
        f"{index_url}?ads-per-page=100&page=007#top": 7,
        f"{index_url}?page=999999999": 999_999_999,
        f"{index_url}?page=1000000000": None,
        f"{index_url}?page=0": None,
        f"{index_url}?page=-1": None,
        f"{index_url}?page=x&page=2": None,
        f"{index_url}?page=2\n": None,
        f"{index_url}?a=1#&page=2": None,
        f"{index_url}/?page=2": None,
        "https://ads.example/ad/1?page=2": None,
        "https://ads.example/go?to=/category/katoikies?page=2": None,
        "::not a url": None,
    }
    assert evaluate_expr(
        spark, parse_index_page_no("text", DEFAULT_SITE), cases
    ) == list(cases.values())


def test_requests_use_site_profile_base_url(spark):
    plan = [
        {"crawl_id": 1, "pref": 1234, "planned_at": CRAWL_START_TIME, "max_pages": 1}
    ]
    site = replace(DEFAULT_SITE, base_url="http://mirror.example/%d")
    assert collect_sorted_column(
        build_index_requests(create_df(spark, schemas.CRAWL_PLAN, plan), site), "url"
    ) == [
        "http://mirror.example/%d/category/katoikies?pref=1234&page=1&ads-per-page=100"
    ]


@pytest.mark.usefixtures("at_any_scale")
def test_crawl_stops_at_first_empty_failed_or_missing_page(spark):
    pages = [
        *(
            make_index_page(1, 1, "/a"),
            make_index_page(1, 2),
            make_index_page(1, 3, "/b"),
        ),
        *(make_index_page(2, 1, "/a"), make_index_page(2, 3, "/b")),
        *(
            make_index_page(3, 1, None),
            make_index_page(3, 2, "/a", status=None),
            make_index_page(3, 3, "/b"),
        ),
        *(
            make_index_page(4, 1, status=500),
            make_index_page(4, 1, "/a", hours=1),
            make_index_page(4, 2, "/b"),
        ),
        *(make_index_page(5, 1), make_index_page(5, 1, "/a", hours=1)),
        make_index_page(6, 2, "/a"),
    ]
    coverage = compute_coverage(create_df(spark, schemas.PAGE_SNAPSHOTS, pages * 2))
    assert {
        row.crawl_id: (row.n_pages, row.stop_reason) for row in coverage.stops.collect()
    } == {
        1: (1, "end_of_list"),
        2: (1, "page_missing"),
        3: (1, "page_failed"),
        4: (2, "page_missing"),
        5: (0, "end_of_list"),
        6: (0, "page_missing"),
    }
    assert collect_sorted_column(coverage.pages, "crawl_id") == [1, 2, 3, 4, 4]


def parse_ad_bodies(spark, *bodies, status=200):
    pages = [make_snapshot(1, "/ad/1", body, status) for body in bodies]
    return collect_rows(parse_ads(create_df(spark, schemas.PAGE_SNAPSHOTS, pages)))


def test_parse_ads_extracts_fields_and_preserves_unknown_labels(spark):
    [ad] = parse_ad_bodies(
        spark,
        """<h1>Δυάρι <b>80</b> τ.μ. &amp; αυλή</h1>
        <dl class="attribute"><dt>Κήπος:</dt><dd>Ναι</dd><dt>Τιμή</dt><dd>(€ 1.200).</dd></dl>"""
        + table(
            [
                ("Τιμή", "1"),
                ("Δημοσιεύτηκε:", "a"),
                ("Ανανεώθηκε:", "b"),
                ("Όροφος", ""),
            ]
        )
        + """<div class="classi-text mrg-top-md"><div><p>Περιγραφή</p></div><p> (Κέντρο) </p></div>
        <a class="btn btn-secondary" href="https://maps.example/maps/place/35.33,25.13,17z">""",
    )
    assert {name: ad[name] for name in schemas.RAW_AD if ad[name] is not None} == {
        "price": "1.200",
        "upload_date": "a",
        "name": "Δυάρι 80 τ.μ. & αυλή",
        "description": "Κέντρο",
        "coordinates": {"lat": 35.33, "lon": 25.13},
        "extra_attrs": [
            {"label": "Όροφος", "value": ""},
            {"label": "Κήπος:", "value": "Ναι"},
        ],
    }


def test_parse_ads_rejects_failed_fetches_and_unpaired_cells(spark):
    unpaired_cells_html = (
        "<h1>a</h1><td class=title>b</td><dl class=attribute><dd>c</dd></dl>"
    )
    ads = parse_ad_bodies(spark, unpaired_cells_html, None, "") + parse_ad_bodies(
        spark, "<h1>a</h1>", status=203
    )
    reasons = ["odd_cells", "fetch_failed", None, "fetch_failed"]
    assert [(ad["reject_reason"], ad["name"]) for ad in ads] == [
        (r, None) for r in reasons
    ]
