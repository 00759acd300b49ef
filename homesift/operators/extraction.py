"""Extract links and raw ad records from HTML. Page bodies are never shuffled."""

from pyspark.sql import DataFrame

from homesift.functions.markup import (
    MultiSelectorScan,
    select_attribute_per_element,
    select_elements,
    first_element,
    joined,
    extract_text,
)
from homesift.functions.sql import (
    collection_literal,
    let,
    quote,
    with_columns,
    with_columns_evaluated_once,
)
from homesift.functions.text import strip
from homesift.functions.urls import parse_map_position
from homesift.operators.pages import (
    IS_FETCHED,
    filter_ad_pages,
    filter_index_pages,
    deduplicate_fetches,
)
from homesift.schemas import FIELDS, RAW_AD, SNAPSHOT_KEY
from homesift.site_profile import DEFAULT_SITE, SiteProfile
from homesift.wording import CELL_TRIM_CHARS, GREEK_LABELS, Labels

_N_TABLE_CELLS = "coalesce(array_size(table_cells.spans), size(table_cells.pieces))"
# Cells are paired by position, so one extra cell would shift every later value to the wrong label.
_HAS_PAIRED_CELLS = f"{_N_TABLE_CELLS} % 2 = 0 AND size(list_cells) % 2 = 0"


def extract_page_texts(snapshots: DataFrame) -> DataFrame:
    """Extract the ``page_text`` of each fetched snapshot."""
    fetched_pages = snapshots.filter(IS_FETCHED)
    return deduplicate_fetches(
        fetched_pages.selectExpr(*SNAPSHOT_KEY, f"{extract_text('html')} AS page_text")
    )


def with_card_hrefs(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add an ``hrefs`` array with the link of each card on the page, or null if a card has none."""
    hrefs_expr = select_attribute_per_element(
        "html", site.card, site.card_link, "href", inside=site.card_body
    )
    return with_columns_evaluated_once(pages, hrefs=hrefs_expr)


def explode_card_links(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Explode ``hrefs`` into one row per link, with its ``url`` and its card's ``link_pos``."""
    links = pages.selectExpr("*", "posexplode_outer(hrefs) AS (link_pos, href)")
    links = with_columns(
        links.filter("href IS NOT NULL"), url=f"{quote(site.base_url)} || href"
    )
    return links.drop("hrefs", "href")


def extract_page_links(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract the links of every fetched index snapshot, keeping the page's URL as ``page_url``."""
    pages = with_card_hrefs(filter_index_pages(snapshots, site).filter("fetched"), site)
    pages = deduplicate_fetches(pages.select(*SNAPSHOT_KEY, "page_no", "hrefs"))
    return explode_card_links(pages.withColumnRenamed("url", "page_url"), site)


def with_page_outlines(pages: DataFrame, site: SiteProfile) -> DataFrame:
    """Add the heading as ``name``, the ``block_text`` and the card ``hrefs``, for any site."""
    pages = with_card_hrefs(with_columns(pages, html="coalesce(html, '')"), site)
    return with_columns(
        pages,
        name=extract_text(first_element("html", site.heading)),
        block_text=extract_text(first_element("html", site.text_block)),
    )


def extract_ad_cells(
    snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return one row per trimmed cell of each fetched ad page, table cells before list cells."""
    cells = _distinct_pages_with_cells(snapshots, site).selectExpr(
        "*", "posexplode(cells) AS (cell_pos, cell_text)"
    )
    section_expr = "if(cell_pos < n_table_cells, 'table', 'list') AS section"
    return cells.selectExpr(*SNAPSHOT_KEY, "cell_pos", section_expr, "cell_text")


def extract_ad_attributes(
    snapshots: DataFrame,
    labels: Labels = GREEK_LABELS,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Return one row per label of each ad page with paired cells, with the ``field`` it maps to."""
    pages = _with_label_value_pairs(
        _distinct_pages_with_cells(snapshots, site).filter("cells_pair_up")
    )
    label_to_field = {
        label: field for field, field_labels in labels.items() for label in field_labels
    }
    return (
        pages.selectExpr("*", "explode_outer(array_distinct(labels)) AS label")
        .selectExpr(
            *SNAPSHOT_KEY,
            "label",
            f"{_label_value_expr('label')} AS label_value",
            "size(labels) - size(array_remove(labels, label)) AS n_pairs",
            f"try_element_at({collection_literal(label_to_field, 'map<string,string>')}, label) AS field",
        )
        .filter("label IS NOT NULL")
    )


def ad_details(snapshots: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Extract the ``name``, ``description`` and ``coordinates`` of each fetched ad page."""
    detail_exprs = _detail_exprs(site)
    pages = with_columns_evaluated_once(
        _parse_fetched_ad_pages(snapshots, site), **detail_exprs
    )
    return deduplicate_fetches(pages.select(*SNAPSHOT_KEY, *detail_exprs))


def parse_ads(
    pages: DataFrame, labels: Labels = GREEK_LABELS, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Replace the ``html`` column with the raw ad columns and a ``reject_reason``.

    The ad columns are null if the fetch failed or the cells don't form label-value pairs. Pairs
    whose label maps to no field are kept in ``extra_attrs``.
    """
    passthrough_columns = [column for column in pages.columns if column != "html"]
    pages = _with_html_parts(
        with_columns(pages, html=f"if({IS_FETCHED}, html, NULL)"), site
    )
    pages = with_columns(
        _with_cells(pages, site),
        reject_reason="""CASE WHEN html IS NULL THEN 'fetch_failed'
                              WHEN NOT cells_pair_up THEN 'odd_cells' END""",
        html="if(cells_pair_up, html, NULL)",
        _parts="if(cells_pair_up, _parts, NULL)",
        cells="if(cells_pair_up, cells, NULL)",
    )
    known_labels = collection_literal(
        [label for field_labels in labels.values() for label in field_labels],
        "array<string>",
    )
    column_exprs = {
        **{field: _field_value_expr(labels.get(field, ())) for field in FIELDS},
        **_detail_exprs(site),
        "extra_attrs": f"""transform(
            array_except(reverse(labels), {known_labels}),
            label -> named_struct('label', label, 'value', {_label_value_expr("label")}))""",
    }
    select_exprs = [f"{column_exprs[column]} AS {column}" for column in RAW_AD]
    return _with_label_value_pairs(pages).selectExpr(
        *passthrough_columns, "reject_reason", *select_exprs
    )


def _build_outline(site: SiteProfile) -> MultiSelectorScan:
    other_selectors = (
        site.attribute_list,
        site.heading,
        site.text_block,
        site.map_button,
    )
    return MultiSelectorScan("html", "_parts", site.table_cell, other_selectors)


def _with_html_parts(pages: DataFrame, site: SiteProfile) -> DataFrame:
    """Scan each ad page's HTML once, for both its cells and its details."""
    return with_columns_evaluated_once(pages, _parts=_build_outline(site).scan())


def _parse_fetched_ad_pages(snapshots: DataFrame, site: SiteProfile) -> DataFrame:
    return _with_html_parts(filter_ad_pages(snapshots, site).filter(IS_FETCHED), site)


def _with_cells(pages: DataFrame, site: SiteProfile) -> DataFrame:
    """Add the trimmed cell texts as ``cells``, plus ``n_table_cells`` and ``cells_pair_up``."""
    lists_expr = _build_outline(site).outermost_elements(site.attribute_list)
    pages = with_columns_evaluated_once(
        pages,
        table_cells=_build_outline(site).element_pieces(),
        list_cells=f"flatten(transform({lists_expr}, items -> {select_elements('items', site.list_cell)}))",
    )

    def merge_cell_fragments(texts_expr: str) -> str:
        list_texts_expr = (
            f"slice({texts_expr}, size(table_cells.pieces) + 1, size(list_cells))"
        )
        table_texts_expr = joined(texts_expr, "table_cells.spans")
        return f"if(table_cells.spans IS NULL, {texts_expr}, {table_texts_expr} || {list_texts_expr})"

    texts_expr = (
        f"transform(table_cells.pieces || list_cells, cell -> {extract_text('cell')})"
    )
    trim_expr = strip("cell", CELL_TRIM_CHARS)
    return with_columns_evaluated_once(
        pages,
        cells=f"transform({let('texts', texts_expr, merge_cell_fragments)}, cell -> {trim_expr})",
        n_table_cells=_N_TABLE_CELLS,
        cells_pair_up=_HAS_PAIRED_CELLS,
    )


def _distinct_pages_with_cells(snapshots: DataFrame, site: SiteProfile) -> DataFrame:
    pages = _with_cells(_parse_fetched_ad_pages(snapshots, site), site)
    return deduplicate_fetches(
        pages.select(*SNAPSHOT_KEY, "cells", "n_table_cells", "cells_pair_up")
    )


def _with_label_value_pairs(pages: DataFrame) -> DataFrame:
    """Add ``labels`` and ``label_values``, reversed so a duplicate label gets its last value."""
    return with_columns_evaluated_once(
        pages,
        labels="reverse(filter(cells, (cell, place) -> place % 2 = 0))",
        label_values="reverse(filter(cells, (cell, place) -> place % 2 = 1))",
    )


def _label_value_expr(label_expr: str) -> str:
    return f"get(label_values, int(array_position(labels, {label_expr})) - 1)"


def _field_value_expr(field_labels: list[str]) -> str:
    values_by_precedence = [
        _label_value_expr(quote(label)) for label in reversed(field_labels)
    ]
    return f"coalesce({', '.join([*values_by_precedence, 'string(NULL)'])})"


def _detail_exprs(site: SiteProfile) -> dict[str, str]:
    outline = _build_outline(site)
    paragraphs_expr = select_elements(
        outline.first_element(site.text_block), site.paragraph
    )
    description_expr = extract_text(
        f"get({paragraphs_expr}, {site.description_paragraph})"
    )
    return {
        "name": extract_text(outline.first_element(site.heading)),
        "description": strip(strip(description_expr, " \n"), "()"),
        "coordinates": parse_map_position(
            outline.first_attribute(site.map_button, "href"), site
        ),
    }
