"""Write the request tables consumed by an external fetcher."""

from pyspark.sql import DataFrame

from homesift.operators.discovery import extract_covered_links, find_new_links
from homesift.operators.pages import build_index_requests
from homesift.operators.skew import HistorySource
from homesift.site_profile import DEFAULT_SITE, SiteProfile
from homesift.sources.tables import write_table


def write_index_requests(
    crawl_plan: DataFrame, path: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Write the crawl plan's index page requests to a new table, using the site's base URL."""
    return write_table(build_index_requests(crawl_plan, site), path)


def write_work_list(
    snapshots: DataFrame,
    seen_urls: HistorySource,
    output_dir: str,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Write new ad URLs to ``<output_dir>/urls`` and their count to ``<output_dir>/summary``."""
    new_links = write_table(
        find_new_links(extract_covered_links(snapshots, site), seen_urls),
        f"{output_dir}/urls",
    )
    write_table(new_links.selectExpr("count(*) AS new_urls"), f"{output_dir}/summary")
    return new_links
