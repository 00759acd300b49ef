"""Batch jobs that process the full snapshot archive, independently of any store."""

from pyspark.sql import DataFrame

from homesift.operators.cleaning import clean_offers, validate
from homesift.operators.extraction import parse_ads
from homesift.operators.merging import first_per_ad
from homesift.operators.pages import (
    IS_FETCHED,
    filter_ad_pages,
    with_page_kind,
    deduplicate_fetches,
)
from homesift.schemas import PAGE_KIND
from homesift.site_profile import DEFAULT_RULES, SiteRules
from homesift.sources.tables import write_table

_OFFER_COLUMNS = (
    "ad_key url fetched_at code transaction location price area price_per_sqm".split()
)


def write_by_page_kind(
    snapshots: DataFrame, path: str, rules: SiteRules = DEFAULT_RULES
) -> None:
    """Append snapshots to an archive partitioned by page kind, so discovery can skip ad pages."""
    with_page_kind(snapshots, rules.site).write.mode("append").partitionBy(
        PAGE_KIND
    ).parquet(path)


def write_raw_records(
    snapshots: DataFrame, path: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Write one raw record per ad page fetch to a new table."""
    records = parse_ads(
        filter_ad_pages(snapshots, rules.site), rules.labels, rules.site
    )
    return write_table(deduplicate_fetches(records), path)


def write_offers(
    snapshots: DataFrame, path: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Write deduplicated offers to a new table, keeping the earliest valid record for each ad."""
    pages = filter_ad_pages(snapshots, rules.site).filter(IS_FETCHED)
    ads = clean_offers(
        validate(parse_ads(pages, rules.labels, rules.site)), rules.vocabulary
    )
    offers = first_per_ad(ads, ["fetched_at", "crawl_id", "url"])
    return write_table(offers.select(*_OFFER_COLUMNS), path)
