"""Reference parsers that extract data from a single page."""

import re
from functools import cache
from urllib.parse import parse_qs, urlsplit

from tests.helpers import Row
from tests.plain.markup import parse

BASE_URL = "https://ads.example"


def page_no(url: str) -> int | None:
    parts = urlsplit(url)
    page_param = parse_qs(parts.query, keep_blank_values=True).get("page", [""])[0]
    if parts.path == "/category/katoikies" and re.fullmatch("[0-9]{1,9}", page_param):
        return int(page_param) or None
    return None


@cache
def extract_card_urls(html: str) -> list[str | None]:
    urls = []
    for card in parse(html).find("article"):
        if "classi-list-item" in card.attributes.get("class", ""):
            bodies = [
                div
                for div in card.find("div")
                if "classi-list-item-body" in div.classes
            ]
            links = [
                a
                for div in bodies[:1]
                for a in div.find("a")
                if "image-content" in a.classes
            ]
            href = links[0].attributes.get("href") if links else None
            urls.append(None if href is None else BASE_URL + href)
    return urls


@cache
def cells(html: str) -> dict[str, list[str]]:
    page = parse(html)
    attribute_lists = [dl for dl in page.find("dl") if "attribute" in dl.classes]
    list_cell_ids = {id(cell) for dl in attribute_lists for cell in dl.find("dt", "dd")}
    sections = {
        "table": [td for td in page.find("td") if {"title", "value"} & set(td.classes)],
        "list": [cell for cell in page.find("dt", "dd") if id(cell) in list_cell_ids],
    }
    return {
        name: [c.text.strip("(),.€ \n") for c in elements]
        for name, elements in sections.items()
    }


def pairs(html: str) -> list[tuple[str, str]] | None:
    """Return (label, value) pairs, or None if either section has an odd number of cells."""
    table_cells, list_cells = cells(html).values()
    if len(table_cells) % 2 or len(list_cells) % 2:
        return None
    texts = table_cells + list_cells
    return list(zip(texts[::2], texts[1::2]))


@cache
def details(html: str) -> Row:
    page = parse(html)
    headings = [h1.text for h1 in page.find("h1")]
    blocks = [
        div for div in page.find("div") if div.classes == ["classi-text", "mrg-top-md"]
    ]
    paragraphs = [p.text for div in blocks[:1] for p in div.find("p")]
    buttons = [a for a in page.find("a") if a.classes == ["btn", "btn-secondary"]]
    number_pattern = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
    href = buttons[0].attributes.get("href", "") if buttons else ""
    coords_match = re.search(f"/maps/place/{number_pattern},{number_pattern}", href)
    return {
        "name": headings[0] if headings else None,
        "description": (
            paragraphs[1].strip(" \n").strip("()") if paragraphs[1:] else None
        ),
        "lat": coords_match and float(coords_match[1]),
        "lon": coords_match and float(coords_match[2]),
    }


def extract_page_outline(html: str | None) -> Row:
    page = parse(html or "")
    links = [next(card.find("a"), None) for card in page.find("li")]
    return {
        "name": next((h1.text for h1 in page.find("h1")), None),
        "block_text": next((article.text for article in page.find("article")), None),
        "n_cards": len(links),
        "hrefs": "\n".join(
            a.attributes["href"] for a in links if a and "href" in a.attributes
        ),
    }
