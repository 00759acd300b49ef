"""Tests for extracting HTML elements, attributes and text. All malformed markup is synthetic."""

from html.entities import html5
from itertools import islice
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from homesift.functions.markup import (
    MultiSelectorScan,
    select_elements,
    first_attribute,
    first_element,
    extract_text,
)
from homesift.operators.extraction import (
    extract_ad_cells,
    ad_details,
    parse_ads,
    with_card_hrefs,
)
from homesift.schemas import PAGE_SNAPSHOTS
from homesift.site_profile import DEFAULT_SITE, Selector
from tests.awkward_tables import generate_malformed_html
from tests.helpers import evaluate_expr, create_df, collect_rows
from tests.plain import pages as plain
from tests.plain.markup import Element, parse
from tests.site import BASE_URL, make_snapshot


def build_element_texts_expr(selector: Selector) -> str:
    return f"transform({select_elements('text', selector)}, element -> {extract_text('element')})"


def assert_expression_results(spark, expression: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expr(spark, expression, cases))) == cases


def test_extract_text_strips_markup_and_preserves_content(spark):
    cases = {
        "a<br>b<!-- c -->&amp;lt;": "ab&lt;",
        "<!DOCTYPE html><?xml x?> a\r\n\t": " a\r\n\t",
        "<a title='1 > 0' href=\"<b>\">x</a>": "x",
        "1 < 2 <3 a<": "1 < 2 <3 a<",
        "<SCRIPT>if(a<b)w('<p>&amp;')</script >&amp;": "if(a<b)w('<p>&amp;')&",
        "<style>a>b{}$1\\</style><scripts><b>c": "a>b{}$1\\c",
        "a<!-- never closed <b>b": "a",
        "cut <a href='x": "cut ",
        "<a='>'>": "'>",
        "&am<b>p; &amp<b>;": "&amp; &;",
        "": "",
        None: None,
    }
    assert_expression_results(spark, extract_text("text"), cases)


def test_decodes_all_named_character_references(spark):
    assert_expression_results(
        spark,
        extract_text("text"),
        {f"&{name} ": f"{text} " for name, text in html5.items()},
    )


def test_decodes_character_reference_edge_cases_per_html5(spark):
    cases = {
        "&#932;&#x3A4;&#X3a4 &#0000000000932a": "ΤΤΤ Τa",
        "&#x1F3E0;&#xFEFF;": "🏠\ufeff",
        "&#128;&#129;&#159;": "€\x81Ÿ",
        "&#0;&#xD800;&#x110000;&#99999999999999999999;": "\ufffd" * 4,
        "&#;&#x;& &; &zzz; &euro": "&#;&#x;& &; &zzz; &euro",
        "&notit; &notin; &ampere": "¬it; ∉ &ere",
    }
    assert_expression_results(spark, extract_text("text"), cases)


def test_class_selector_matches_tokens_of_first_class_attribute(spark):
    cases = {
        "<TD CLASS=title>a</TD><td class = 'x\nvalue y'>b</td>": ["a", "b"],
        "<td data-tip='a>b' hidden class=\"value\"id=x>a</td>": ["a"],
        '<td class="subtitle">a</td><td class="Value">b</td><td class=values>c</td>': [],
        '<td data-class="value">a</td><td title="class=value ">b</td><tdx class=value>': [],
        '<td class="x" id="value">a</td><td class=x class=value>b</td>': [],
        "<!-- <td class=value> --><script>'<td class=value>'</script>": [],
        "<a title='<td class=value>'>": [],
    }
    assert_expression_results(
        spark, build_element_texts_expr(Selector("td", any_class="title value")), cases
    )


def test_exact_and_substring_class_selectors(spark):
    page = '<p class=" a  b ">1</p><p class="b a">2</p><p class="a b c">3</p><p class=cab>4</p>'
    assert_expression_results(
        spark,
        build_element_texts_expr(Selector("p", exact_classes="a b")),
        {page: ["1"]},
    )
    assert_expression_results(
        spark,
        build_element_texts_expr(Selector("p", class_contains="c")),
        {page: ["3", "4"]},
    )


def test_element_closes_at_end_tag_parent_end_or_end_of_page(spark):
    cases = {
        "<p>a<b>b</p>c": ["ab"],
        "<div><p>a</div>b": ["a"],
        "<p>a</div>b</p>c": ["ab"],
        "<p>a<p>b</p>c</p>d": ["abc", "b"],
        "<p>a<br>b</br>c": ["abc"],
        "<p/>a<p id=x/>b": ["", "b"],
        "<p>a<script>'</p>'</script><!-- </p> -->b</p>": ["a'</p>'b"],
        "<p>" + "<i>" * 30 + "a" + "</i>" * 30 + "b</p>c": ["ab"],
    }
    assert_expression_results(spark, build_element_texts_expr(Selector("p")), cases)


def test_first_attribute_reads_only_first_matching_element(spark):
    cases = {
        "<a HREF='/x'><a href=/y>": "/x",
        "<a data-href='#' href = /x/ id=1>": "/x/",
        '<a href="?a=1&amp;amp;b&copy=2&#38;&lt">': "?a=1&amp;b&copy=2&<",
        '<a href=" it\'s > ">': " it's > ",
        '<a href="">': "",
        "<a href id=x>": "",
        "<a hreflang=el><a href=/y>": None,
        "<abbr href=/x>": None,
        "<a href='/cut": None,
    }
    assert_expression_results(
        spark, first_attribute("text", Selector("a"), "href"), cases
    )


@pytest.mark.parametrize("tags", ["li", "a b", "article"])
def test_malformed_html_extraction_matches_reference_parser(spark, tags):
    rng = Random(tags)
    pages = [generate_malformed_html(rng) for _ in range(3000)]
    expected = [
        [element.text for element in parse(page).find(*tags.split())] for page in pages
    ]
    assert_expression_results(
        spark, build_element_texts_expr(Selector(tags)), dict(zip(pages, expected))
    )
    first_texts = [texts[0] if texts else None for texts in expected]
    assert_expression_results(
        spark,
        extract_text(first_element("text", Selector(tags))),
        dict(zip(pages, first_texts)),
    )


def test_first_attribute_searches_only_first_container(spark):
    def get_expected_href(page: str) -> str | None:
        links = [
            link
            for item in islice(parse(page).find("li"), 1)
            for link in item.find("a")
        ]
        return links[0].attributes.get("href") if links else None

    rng = Random(0)
    cases = {
        page: get_expected_href(page)
        for page in (generate_malformed_html(rng) for _ in range(3000))
    }
    assert_expression_results(
        spark,
        first_attribute("text", Selector("a"), "href", inside=Selector("li")),
        cases,
    )


def test_parses_multi_megabyte_page_without_truncation(spark):
    filler = '<b id="x">a &amp; b</b><br>' * 100_000
    pages = [
        f"{filler}<p>{filler}{unmatched_tag}end</p>" for unmatched_tag in ("", "</i>")
    ]
    assert (
        evaluate_expr(spark, build_element_texts_expr(Selector("p")), pages)
        == [["a & b" * 100_000 + "end"]] * 2
    )


def test_ignores_unmatched_end_tag_in_malformed_html(spark):
    tokens = [
        *"<>/=\"' x&",
        "<p",
        "<p>",
        "</p>",
        "<b>",
        "</b",
        "<br",
        "<!--",
        "-->",
        "<script",
    ]
    rng = Random(1)
    suffixes = ["".join(rng.choices(tokens, k=15)) for _ in range(20_000)]
    text_expr = extract_text(first_element("text", Selector("p")))
    with_unmatched_tag = evaluate_expr(
        spark, text_expr, (f"<p></stray>{suffix}" for suffix in suffixes)
    )
    assert (
        evaluate_expr(spark, text_expr, (f"<p>{suffix}" for suffix in suffixes))
        == with_unmatched_tag
    )


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.text("<>/!-=\"' pP&#x;1a\n", max_size=30), min_size=200, max_size=200)
)
def test_selection_handles_arbitrary_text(spark, pages):
    assert None not in evaluate_expr(
        spark, build_element_texts_expr(Selector("p")), pages
    )


def test_class_selector_supports_numeric_character_references(spark):
    cases = {
        '<td class="ti&#116;le">a</td><td class=&#X74;itle>b</td>': ["a", "b"],
        '<td class="ti&#84;le">a</td><td class="ti&amp;#116;le">b</td>': [],
    }
    assert_expression_results(
        spark, build_element_texts_expr(DEFAULT_SITE.table_cell), cases
    )


def test_nested_or_unclosed_lists_produce_no_duplicate_cells(spark):
    start = '<dl class="attribute">'
    cases = {
        f"{start}<dt>A</dt><dd>1</dd>{start}<dt>B</dt><dd>2</dd></dl>": "A1B2",
        f"{start}{start}<dt>A</dt><dd>1</dd></dl><dt>B</dt></dl><dd>outside</dd>": "A1B",
        f"{start}<dt>A</dt><dd>1</dd>{start}<dt>B</dt>": "A1B",
        f"<div>{start}<dt>A</dt></div><dd>outside</dd><dl>{start}<dd>1</dd></dl></dl>": "A1",
        f"{start}<dt>A</dt><dd>1</dd>" * 200: "A1" * 200,
    }
    rows = (make_snapshot(crawl_id, "/ad", html) for crawl_id, html in enumerate(cases))
    pages = create_df(spark, PAGE_SNAPSHOTS, rows)
    cells = collect_rows(extract_ad_cells(pages).sort("cell_pos"))
    reasons = dict(
        map(tuple, parse_ads(pages).select("crawl_id", "reject_reason").collect())
    )
    for crawl_id, expected in enumerate(cases.values()):
        assert [c["cell_text"] for c in cells if c["crawl_id"] == crawl_id] == list(
            expected
        )
        assert reasons[crawl_id] == ("odd_cells" if len(expected) % 2 else None)


def generate_deeply_nested_html(rng: Random) -> str:
    """Generate HTML with hundreds of nested tags, closed individually, in bulk or not at all."""
    opening = [
        "<td class=value>",
        "<tr>",
        "<b>",
        "<i>",
        "a&amp;",
        "<td class='title'/>",
        "</font>",
    ]
    closing = ["</td>", "</tr>", "</b>", "</i>", "β"]
    token_pools = rng.choices([opening, opening, closing, ["<div>"], ["</div>"]], k=12)
    chunks = (
        rng.choices(pool, k=rng.randrange(80) if pool[1:] else 1)
        for pool in token_pools
    )
    return "".join(map("".join, chunks))


def test_deeply_nested_cells_match_reference_parser(spark):
    rng = Random(2)
    htmls = [generate_deeply_nested_html(rng) for _ in range(150)]
    pages = create_df(
        spark,
        PAGE_SNAPSHOTS,
        (make_snapshot(n, "/ad", html) for n, html in enumerate(htmls)),
    )
    cells = (
        extract_ad_cells(pages)
        .sort("crawl_id", "cell_pos")
        .select("crawl_id", "cell_text")
        .collect()
    )
    assert cells == [
        (n, td.text) for n, html in enumerate(htmls) for td in parse(html).find("td")
    ]

    def get_outermost_div_texts(element: Element) -> list[str]:
        children = (child for child in element.children if isinstance(child, Element))
        return (
            [element.text]
            if element.tag == "div"
            else sum(map(get_outermost_div_texts, children), [])
        )

    divs_expr = select_elements("text", Selector("div"), outermost=True)
    expected = {html: get_outermost_div_texts(parse(html)) for html in htmls}
    assert_expression_results(
        spark, f"transform({divs_expr}, it -> {extract_text('it')})", expected
    )


def site_soup(rng: Random, tags: list[str], depth: int) -> str:
    """Generate nested elements, some unclosed, self-closing, commented out or closed twice."""

    def generate_element(tag: str) -> str:
        start = f"<{tag.format(rng.randrange(90))}>"
        end = f"</{tag.split()[0]}>"
        inner = site_soup(rng, tags, depth - 1) if depth and rng.random() < 0.6 else ""
        element = (
            start
            + rng.choice(["", "α", " 1 < 2 ", "<p>β</p><p>(γ&amp;δ)"])
            + inner
            + end
        )
        edge_cases = [
            start + inner,
            f"{start[:-1]} />",
            f"<!--{start}-->",
            f"<script>{start}</script>",
        ]
        return (
            element if rng.random() < 0.9 else rng.choice([*edge_cases, element + end])
        )

    return "".join(map(generate_element, rng.choices(tags, k=rng.randint(1, 3))))


def test_card_links_match_reference_parser(spark):
    tags = [
        *('article class="classi-list-item"', "article", "div", "b", "br"),
        *("DIV class=classi-list-item-body", "div class='row classi-list-item-body'"),
        *(
            'a class="image-content" href="/{}&amp;"',
            "A HREF='>{}' class=image-content",
        ),
        *("a class=image-content href=/{}", "a class=image-content", "a href='/other'"),
        'a class=image-content href=""',
    ]
    rng = Random(3)
    htmls = [site_soup(rng, tags, depth=5) for _ in range(4000)]
    pages = create_df(spark, {"html": "string"}, ({"html": html} for html in htmls))
    hrefs_per_page = [row["hrefs"] for row in collect_rows(with_card_hrefs(pages))]
    urls = [
        [None if href is None else BASE_URL + href for href in hrefs]
        for hrefs in hrefs_per_page
    ]
    assert urls == list(map(plain.extract_card_urls, htmls))


def test_ad_cells_and_details_match_reference_parser(spark):
    tags = [
        *(
            "td class=value",
            "TD class='title' id='>'",
            "td",
            "dl class=attribute",
            "dl",
        ),
        *("dt", "dd", "H1", "b", "div", 'div class="classi-text mrg-top-md"'),
        *(
            "a class='btn btn-secondary'",
            'a class="btn btn-secondary" href="/maps/place/{},2"',
        ),
    ]
    rng = Random(4)
    htmls = [site_soup(rng, tags, depth=i % 3) for i in range(4000)]
    pages = create_df(
        spark,
        PAGE_SNAPSHOTS,
        (make_snapshot(n, "/ad", html) for n, html in enumerate(htmls)),
    )
    cells = (
        extract_ad_cells(pages)
        .sort("crawl_id", "cell_pos")
        .select("crawl_id", "section", "cell_text")
    )
    assert cells.collect() == [
        (i, section, text)
        for i, html in enumerate(htmls)
        for section, texts in plain.cells(html).items()
        for text in texts
    ]
    details = (
        ad_details(pages)
        .sort("crawl_id")
        .select("name", "description", "coordinates.*")
    )
    assert collect_rows(details) == list(map(plain.details, htmls))


def test_single_pass_scan_finds_all_elements_unless_overlapping_or_ambiguously_closed(
    spark,
):
    scanner = MultiSelectorScan(
        "text", "parts", Selector("td"), [Selector("h1"), Selector("td", "wide")]
    )
    cases = {
        "<h1 id=a>b</h1><!--<td>--><tr><td><i>c</i></td><td>d": [
            "<h1 id=a>b",
            "><i>c</i>",
            ">d",
        ],
        "<p>nothing</p>": [],
        "<td><h1>a</h1></td>": None,
        "<td class=wide>a</td>": None,
        "<h1>a</stray></h1>": None,
    }
    assert_expression_results(spark, scanner.scan(), cases)
