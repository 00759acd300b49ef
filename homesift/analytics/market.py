"""Asking prices by location, property type and month. Rents and sales are aggregated separately."""

from pyspark.sql import DataFrame

from homesift.functions.dates import month_start
from homesift.functions.sql import with_columns
from homesift.functions.text import split_comma_separated
from homesift.operators.medians import compute_grouped_medians
from homesift.operators.merging import first_per_ad
from homesift.operators.skew import MaterializedFrame, lookup_join, saved, top_n_per_key

# Grouping keys that define a market of comparable ads.
MARKET_KEYS = ("transaction", "location")
# Minimum sample size for reliable market statistics.
MIN_MARKET_ADS = 10
BARGAIN_RATIO = 0.75

# Scale factor and recommended threshold for the modified z-score of Iglewicz and Hoaglin (1993).
_DEVIATIONS_PER_MAD = 0.6745
_OUTLIER_Z_SCORE = 3.5
_MIN_SPREAD = 1e-6


def is_positive_finite(amount: str) -> str:
    """Return a SQL predicate for a positive, finite amount. Spark orders NaN above infinity."""
    return f"{amount} > 0 AND {amount} < double('inf')"


def priced_ads(listings: DataFrame) -> DataFrame:
    """Return deduplicated ads with a valid price and area, adding ``unit_price``."""
    ads = first_per_ad(listings).filter(
        f"{is_positive_finite('price')} AND {is_positive_finite('area')}"
    )
    return with_columns(ads, unit_price="try_divide(price, area)")


def summarise_markets(listings: DataFrame) -> DataFrame:
    """Compute rollup medians by transaction (``level`` 1), plus location (2), plus type (3)."""
    ads = priced_ads(listings).select(
        *MARKET_KEYS, "type", "price", "area", "unit_price", "negotiable"
    )
    ads_by_level = with_columns(
        saved(ads).selectExpr("*", "explode(array(1, 2, 3)) AS level"),
        location="if(level >= 2, location, NULL)",
        type="if(level = 3, type, NULL)",
    )
    keys = ["level", *MARKET_KEYS, "type"]
    medians = {f"median_{col}": col for col in ("price", "area", "unit_price")}
    extra_aggs = ["count(*) AS n_ads", "avg(int(negotiable)) AS negotiable_share"]
    summary = compute_grouped_medians(ads_by_level, keys, medians, extra_aggs)
    return summary.select(*keys, "n_ads", *medians, "negotiable_share")


def compute_monthly_trend(listings: DataFrame) -> DataFrame:
    """Compute each market's monthly median unit price, 3-month rolling median and year-over-year ratio."""
    month = month_start("coalesce(upload_date, date(fetched_at))")
    ads = saved(
        _get_priced_ads_with_location(listings).selectExpr(
            *MARKET_KEYS, f"{month} AS month", "unit_price"
        )
    )
    # Each ad contributes to its own month and to the rolling median of the next two.
    exploded = ads.selectExpr("*", "explode(array(0, 1, 2)) AS age").selectExpr(
        *MARKET_KEYS,
        "add_months(month, age) AS month_start",
        "unit_price",
        "if(age = 0, unit_price, NULL) AS own_price",
    )
    monthly_medians = compute_grouped_medians(
        exploded,
        [*MARKET_KEYS, "month_start"],
        {"median_unit_price": "own_price", "median_3_months": "unit_price"},
        ["count(own_price) AS n_ads"],
    ).filter("n_ads > 0")
    prior_year_median = """max(median_unit_price) OVER (
        PARTITION BY transaction, location ORDER BY year(month_start) * 12 + month(month_start)
        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"""
    return with_columns(
        monthly_medians,
        year_ratio=f"try_divide(median_unit_price, {prior_year_median})",
    )


def compute_rental_yields(listings: DataFrame) -> DataFrame:
    """Compute gross yield (annual rent / sale price) for each location and type that has both."""
    ads = _get_priced_ads_with_location(listings).filter(
        "type IS NOT NULL AND transaction IN ('Rent', 'Sale')"
    )
    prices = ads.selectExpr(
        "location",
        "type",
        "if(transaction = 'Rent', unit_price, NULL) AS rent",
        "if(transaction = 'Sale', unit_price, NULL) AS sale",
    )
    medians = compute_grouped_medians(
        saved(prices),
        ["location", "type"],
        {"rent_per_sqm": "rent", "sale_per_sqm": "sale"},
        ["count(rent) AS n_rent", "count(sale) AS n_sale"],
    )
    return with_columns(
        medians.filter("n_rent > 0 AND n_sale > 0"),
        gross_yield="try_divide(12 * rent_per_sqm, sale_per_sqm)",
    )


def find_price_outliers(listings: DataFrame) -> DataFrame:
    """Find ads whose log unit price is an outlier in their market, by MAD-based modified z-score."""
    ads = _get_priced_ads_with_location(listings).selectExpr(
        "listing_id", *MARKET_KEYS, "unit_price", "ln(unit_price) AS level"
    )
    ads = saved(ads)
    medians = compute_grouped_medians(
        ads, MARKET_KEYS, {"centre": "level"}, ["count(*) AS n_ads"]
    )
    ads_with_median = lookup_join(
        ads, medians.filter(f"n_ads >= {MIN_MARKET_ADS}"), MARKET_KEYS
    )
    market_mad = compute_grouped_medians(
        ads_with_median, MARKET_KEYS, {"spread": "abs(level - centre)"}
    )
    scored = lookup_join(
        ads_with_median, market_mad.filter(f"spread >= {_MIN_SPREAD}"), MARKET_KEYS
    ).selectExpr(
        "listing_id",
        *MARKET_KEYS,
        "unit_price",
        "exp(centre) AS typical_unit_price",
        f"try_divide({_DEVIATIONS_PER_MAD} * (level - centre), spread) AS score",
    )
    return scored.filter(f"abs(score) > {_OUTLIER_Z_SCORE}")


def find_cheapest_offers(listings: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` cheapest ads by unit price per market and type, breaking ties by latest fetch."""
    ads = _get_priced_ads_with_location(listings).filter("type IS NOT NULL")
    order_by = ["unit_price", "fetched_at DESC", "listing_id"]
    return top_n_per_key(ads, [*MARKET_KEYS, "type"], order_by, n, "offer_rank").select(
        "listing_id", *MARKET_KEYS, "type", "offer_rank", "price", "area", "unit_price"
    )


def compute_feature_premiums(listings: DataFrame) -> DataFrame:
    """Compute each feature's share of ads and their median unit price relative to the market."""
    ads = saved(
        _get_priced_ads_with_location(listings).select(
            *MARKET_KEYS, "unit_price", "other"
        )
    )
    markets = saved(
        compute_grouped_medians(
            ads, MARKET_KEYS, {"usual": "unit_price"}, ["count(*) AS n_ads"]
        )
    )
    features = lookup_join(ads, markets.drop("n_ads"), MARKET_KEYS).selectExpr(
        "transaction",
        f"explode({split_comma_separated('other')}) AS feature",
        "try_divide(unit_price, usual) AS relative_price",
    )
    premiums = compute_grouped_medians(
        features,
        ["transaction", "feature"],
        {"median_relative_price": "relative_price"},
        ["count(*) AS n_ads"],
    )
    totals = markets.groupBy("transaction").sum("n_ads").toDF("transaction", "n_all")
    return lookup_join(premiums, totals, ["transaction"]).selectExpr(
        "transaction",
        "feature",
        "n_ads",
        "n_ads / n_all AS share",
        "median_relative_price",
    )


def compute_benchmarks(listings: DataFrame) -> DataFrame:
    """Compute the median unit price (``benchmark``) of markets with at least ``MIN_MARKET_ADS`` ads."""
    ads = saved(
        _get_priced_ads_with_location(listings).select(*MARKET_KEYS, "unit_price")
    )
    markets = compute_grouped_medians(
        ads, MARKET_KEYS, {"benchmark": "unit_price"}, ["count(*) AS n_ads"]
    )
    return markets.filter(f"n_ads >= {MIN_MARKET_ADS}").drop("n_ads")


def find_bargains(offers: DataFrame, benchmarks: MaterializedFrame) -> DataFrame:
    """Find offers whose unit price is well below their market's median from ``compute_benchmarks``."""
    priced_offers = offers.filter("price > 0 AND area > 0")
    joined = lookup_join(
        with_columns(priced_offers, unit_price="try_divide(price, area)"),
        benchmarks,
        MARKET_KEYS,
    )
    return with_columns(
        joined.filter(f"unit_price < {BARGAIN_RATIO} * benchmark"),
        price_ratio="try_divide(unit_price, benchmark)",
    )


def _get_priced_ads_with_location(listings: DataFrame) -> DataFrame:
    return priced_ads(listings).filter("location IS NOT NULL")
