"""Track page and price changes over time."""

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.operators.cleaning import filter_accepted, clean_offers, validate
from homesift.operators.components import with_components
from homesift.operators.discovery import extract_covered_links
from homesift.operators.extraction import parse_ads
from homesift.operators.merging import with_ad_key
from homesift.operators.pages import IS_FETCHED, filter_ad_pages, deduplicate_fetches
from homesift.operators.sequences import prepare_ordered_rows, with_streaks
from homesift.operators.skew import (
    MaterializedFrame,
    first_per_key,
    lookup_join,
    materialize_with_stats,
    prefilter_history,
    saved,
)
from homesift.schemas import SNAPSHOT_KEY
from homesift.site_profile import DEFAULT_RULES, SiteRules

# Sort key for an ad's records, independent of arrival order.
RECORD_ORDER = "struct(fetched_at, record_id)"


def build_page_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row, with its body, per streak of a URL's fetches with the same status and body.

    Changes are detected on SHA-256 digests, and the scan outputs only each version's first body.
    """
    digests = snapshots.selectExpr(
        *SNAPSHOT_KEY, "status", "unhex(sha2(html, 256)) AS digest"
    )
    fetches = with_streaks(
        digests.distinct(), ["url"], ["fetched_at", "crawl_id"], ["status", "digest"]
    )
    versions = fetches.groupBy("url", "stretch_no").agg(
        *exprs(
            "max(if(starts_stretch, crawl_id, NULL)) AS crawl_id",
            "min(fetched_at) AS fetched_at",
            "max(fetched_at) AS last_fetched_at",
            "count(*) AS n_fetches",
        )
    )
    versions = materialize_with_stats(versions, broadcast_columns=SNAPSHOT_KEY)
    # Force a sort-merge join: bodies compress so well that Spark might otherwise broadcast them.
    bodies = deduplicate_fetches(
        prefilter_history(snapshots, versions, SNAPSHOT_KEY)
    ).hint("merge")
    return versions.rows.join(bodies, list(SNAPSHOT_KEY)).selectExpr(
        "url",
        "stretch_no AS version_no",
        "status",
        "fetched_at AS first_fetched_at",
        "last_fetched_at",
        "n_fetches",
        "html",
    )


def extract_asking_prices(records: DataFrame) -> DataFrame:
    """Return the ad key, fetch time, record ID and repaired price of each valid raw offer."""
    offers = with_ad_key(filter_accepted(validate(records)))
    return offers.selectExpr(
        "ad_key", "fetched_at", "record_id", "repaired_price AS price"
    )


def build_price_periods(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Build each ad's constant-price periods from both its stored listings and its raw records."""
    stored_prices = with_ad_key(listings).selectExpr(
        "ad_key", "fetched_at", "false AS from_feed", "listing_id AS row_id", "price"
    )
    feed_prices = extract_asking_prices(records).selectExpr(
        "ad_key", "fetched_at", "true AS from_feed", "record_id AS row_id", "price"
    )
    observations = with_streaks(
        stored_prices.unionByName(feed_prices),
        ["ad_key"],
        ["fetched_at", "from_feed", "row_id"],
        ["price"],
    )
    # Also emit each period's first row under the previous period, to set that period's valid_to.
    first_period_expr = "if(starts_stretch, greatest(stretch_no - 1, 1), stretch_no)"
    exploded_df = observations.selectExpr(
        "*", f"explode(sequence({first_period_expr}, stretch_no)) AS period_no"
    )
    is_period_start = "period_no = stretch_no AND starts_stretch"
    return exploded_df.groupBy("ad_key", "period_no").agg(
        *exprs(
            f"max(if({is_period_start}, price, NULL)) AS price",
            f"max(if({is_period_start}, previous.price, NULL)) AS previous_price",
            "min(fetched_at) AS valid_from",
            "max(if(period_no < stretch_no, fetched_at, NULL)) AS valid_to",
            "count_if(period_no = stretch_no) AS n_observations",
        )
    )


def get_surrounding_prices(history: DataFrame, ads: MaterializedFrame) -> DataFrame:
    """Return each ad's asking prices at or after its ``since``, plus the latest one before it."""
    prices = saved(lookup_join(history, ads, ["ad_key"]))
    prior_prices = prices.filter(f"{RECORD_ORDER} < since")
    latest_prior_prices = first_per_key(
        prior_prices, ["ad_key"], ["fetched_at DESC", "record_id DESC"]
    )
    return (
        prices.filter(f"{RECORD_ORDER} >= since")
        .union(latest_prior_prices)
        .select(*history.columns)
    )


def update_price_summaries(
    summaries: DataFrame, new_prices: DataFrame, surrounding_prices: DataFrame
) -> DataFrame:
    """Incrementally update the per-ad price ``summaries`` with ``new_prices``.

    ``surrounding_prices`` are the existing prices that the new ones interleave with, as returned by
    ``get_surrounding_prices``. The cuts and rises between them are subtracted from the counts, and
    those of the merged sequence are added.
    """
    prices = with_columns(new_prices, is_new="true").unionByName(
        with_columns(surrounding_prices, is_new="false")
    )
    ordered_prices = prepare_ordered_rows(
        prices, ["ad_key"], ["fetched_at", "record_id", "is_new"]
    )
    ordered_prices = ordered_prices.with_previous("before", "price")
    ordered_prices = ordered_prices.with_previous(
        "once_before", "if(is_new, NULL, price)"
    )
    changes = ordered_prices.rows.groupBy("ad_key").agg(
        *exprs(
            f"min_by(if(is_new, price, NULL), {RECORD_ORDER}) AS new_first_price",
            "max(struct(fetched_at, record_id, price)) AS latest",
            "min(price) AS new_lowest_price",
            "count_if(is_new) AS n_new",
            "count_if(price < before) - count_if(NOT is_new AND price < once_before) AS more_cuts",
            "count_if(price > before) - count_if(NOT is_new AND price > once_before) AS more_rises",
        )
    )
    return changes.join(summaries, "ad_key", "left").selectExpr(
        "ad_key",
        "coalesce(new_first_price, first_price) AS first_price",
        "latest.price AS current_price",
        "least(lowest_price, new_lowest_price) AS lowest_price",
        "latest.fetched_at AS last_seen",
        "latest.record_id AS last_record_id",
        "coalesce(n_records, 0) + n_new AS n_records",
        "coalesce(n_cuts, 0) + more_cuts AS n_cuts",
        "coalesce(n_rises, 0) + more_rises AS n_rises",
    )


def get_offers_as_of(
    snapshots: DataFrame, listings: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return each URL that a crawl listed, with its latest known values as of the crawl's end.

    Values come from the latest stored listing or valid page, preferring the page on a tie. The
    as-of join is a single time-ordered pass over each URL's links and observations, which avoids
    a many-to-many join.
    """
    value_columns = ("code", "transaction", "location", "price", "area")
    crawl_end_times = snapshots.groupBy("crawl_id").agg(
        *exprs("max(fetched_at) AS as_of")
    )
    links = (
        extract_covered_links(snapshots, rules.site)
        .select("crawl_id", "url")
        .distinct()
    )
    listed_urls = materialize_with_stats(
        lookup_join(links, crawl_end_times, ["crawl_id"]), broadcast_columns=["url"]
    )

    def to_observations(
        df: DataFrame, source: str, rank: int, id_column: str
    ) -> DataFrame:
        observation_expr = f"struct('{source}' AS source, fetched_at AS observed_at, {', '.join(value_columns)})"
        order_exprs = (
            "fetched_at AS as_of",
            f"{rank} AS rank",
            f"{id_column} AS row_id",
        )
        return df.selectExpr("url", *order_exprs, f"{observation_expr} AS seen")

    pages = prefilter_history(
        filter_ad_pages(snapshots, rules.site).filter(IS_FETCHED), listed_urls, ["url"]
    )
    ads = clean_offers(
        validate(parse_ads(pages, rules.labels, rules.site)), rules.vocabulary
    )
    stored_listings = prefilter_history(
        listings.filter("url IS NOT NULL"), listed_urls, ["url"]
    )
    events = saved(
        to_observations(stored_listings, "stored", 0, "listing_id")
        .union(to_observations(ads, "page", 1, "crawl_id"))
        .union(listed_urls.rows.selectExpr("url", "as_of", "2", "crawl_id", "NULL"))
    )
    timeline = prepare_ordered_rows(
        events, ["url"], ["as_of", "rank", "row_id"]
    ).with_previous("known", "seen")
    offers = timeline.rows.filter("rank = 2")
    return offers.selectExpr("row_id AS crawl_id", "url", "as_of", "known.*")


def group_reposts(records: DataFrame) -> DataFrame:
    """Group records that are transitively connected by a shared URL, code or report code.

    Records that share an identifier are each linked to the one with the lowest ID rather than
    pairwise, so an identifier produces at most one edge per record.
    """
    identifiers = records.selectExpr(
        "record_id", "posexplode(array(url, code, report_code)) AS (kind, identifier)"
    ).filter("identifier != ''")
    shared_identifiers = (
        identifiers.groupBy("kind", "identifier")
        .agg(*exprs("min(record_id) AS first_id", "count(*) AS n_records"))
        .filter("n_records > 1")
    )
    edges = lookup_join(identifiers, shared_identifiers, ["kind", "identifier"])
    members = with_components(
        records.select("record_id", "fetched_at"),
        "record_id",
        edges.selectExpr("record_id AS a", "first_id AS b"),
    )
    groups = members.groupBy("component").agg(
        *exprs(
            "min(record_id) AS group_id",
            "count(*) AS size",
            "min(fetched_at) AS first_seen",
        )
    )
    return lookup_join(
        members, groups.filter("size > 1"), ["component"], "left"
    ).selectExpr(
        "record_id",
        "coalesce(group_id, record_id) AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(first_seen, fetched_at) AS first_seen",
    )
