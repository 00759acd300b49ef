"""Builders for synthetic pages of the Greek site, used as crawl test data."""

from datetime import datetime, timedelta

from homesift.wording import GREEK_LABELS
from tests.helpers import Row

BASE_URL = "https://ads.example"
CRAWL_START_TIME = datetime(2025, 3, 1, 6, 30)


def card(href: str | None) -> str:
    link = "" if href is None else f'<a class="image-content" href="{href}"></a>'
    return f'<article class="classi-list-item"><div class="classi-list-item-body">{link}</article>'


def table(pairs: list[tuple[str, str]]) -> str:
    rows = (
        f'<tr><td class="title">{k}</td><td class="value">{v}</td></tr>'
        for k, v in pairs
    )
    return f"<table>{''.join(rows)}</table>"


def make_ad_html(**overrides: str | None) -> str:
    """Build ad HTML from valid defaults and field overrides. Fields set to None are omitted."""
    values = {"transaction": "Ενοικίαση", "price": "400", "area": "50", **overrides}
    return table(
        [
            (GREEK_LABELS[field][0], text)
            for field, text in values.items()
            if text is not None
        ]
    )


def make_snapshot(
    crawl_id: int,
    path: str,
    html: str | None,
    status: int | None = 200,
    hours: float = 0,
) -> Row:
    """Build a page snapshot row. Crawls run one day apart, with crawl 1 at CRAWL_START_TIME."""
    fetched_at = CRAWL_START_TIME + timedelta(days=crawl_id - 1, hours=hours)
    url = BASE_URL + path
    return {
        "crawl_id": crawl_id,
        "url": url,
        "status": status,
        "html": html,
        "fetched_at": fetched_at,
    }


def make_index_page(
    crawl_id: int, page_no: int, *hrefs: str | None, **snapshot_kwargs
) -> Row:
    path = f"/category/katoikies?pref=1&page={page_no}&ads-per-page=100"
    return make_snapshot(crawl_id, path, "".join(map(card, hrefs)), **snapshot_kwargs)


def make_ad_page(crawl_id: int, path: str, **overrides: str | None) -> Row:
    return make_snapshot(crawl_id, path, make_ad_html(**overrides))
