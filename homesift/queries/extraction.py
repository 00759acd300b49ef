"""Queries that extract text, links, cells and raw records from stored pages."""

from pyspark.sql import DataFrame, SparkSession

from homesift.operators import extraction
from homesift.plans.archive import write_raw_records
from homesift.queries import views
from homesift.schemas import SNAPSHOT_KEY
from homesift.session import new_work_path
from homesift.site_profile import SiteProfile, SiteRules
from homesift.sources.tables import InputTables

# Profile for an article site, where navigation list items are treated as cards.
ARTICLE_SITE = {
    "card": {"tags": "li"},
    "card_body": None,
    "card_link": {"tags": "a"},
    "heading": {"tags": "h1"},
    "text_block": {"tags": "article"},
}


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each fetched page, stripping markup and decoding HTML entities."""
    return extraction.extract_page_texts(
        InputTables(spark, data_dir).snapshots_to_parse()
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ad link from each card on every fetched index page."""
    links = extraction.extract_page_links(
        InputTables(spark, data_dir).snapshots_to_parse()
    )
    return links.select(
        "crawl_id", "page_url", "fetched_at", "link_pos", "page_no", "url"
    )


def extract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trimmed label and value cells from every fetched ad page."""
    return extraction.extract_ad_cells(
        InputTables(spark, data_dir).snapshots_to_parse()
    )


def collect_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label-value pairs from every ad page, including unknown labels."""
    tables = InputTables(spark, data_dir)
    return extraction.extract_ad_attributes(
        tables.snapshots_to_parse(), tables.labels()
    )


def extract_ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heading, description and coordinates from every fetched ad page."""
    details = extraction.ad_details(InputTables(spark, data_dir).snapshots_to_parse())
    return details.selectExpr(
        *SNAPSHOT_KEY, "name", "description", *views.COORDINATE_COLUMNS
    )


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored ad page into a raw record of strings, or a reject reason."""
    tables = InputTables(spark, data_dir)
    folder = new_work_path(spark, "raw-records")
    rules = SiteRules(labels=tables.labels())
    return write_raw_records(tables.snapshots_to_parse(), folder, rules).selectExpr(
        *SNAPSHOT_KEY,
        "reject_reason",
        *views.RAW_AD_COLUMNS,
        "array_size(extra_attrs) AS n_extra"
    )


def extract_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction on another site's pages, changing only the selectors."""
    pages = InputTables(spark, data_dir).pages()
    outlines = extraction.with_page_outlines(pages, SiteProfile.from_dict(ARTICLE_SITE))
    hrefs_expr = r"array_join(hrefs, '\n') AS hrefs"
    return outlines.selectExpr(
        "page_id", "name", "block_text", "size(hrefs) AS n_cards", hrefs_expr
    )
