"""Approximate aggregations using sketches whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame

from homesift.analytics.market import MARKET_KEYS, priced_ads
from homesift.functions.sql import exprs
from homesift.operators.pages import IS_FETCHED

# 2 ** 15 registers: at most 32 KB per day, with a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Number of counters in the top-k sketch; keeps the count error below 0.2% of the day's rows.
_MAX_TRACKED_URLS = 2_000


def build_daily_url_sketches(snapshots: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the fetched URLs per ``fetch_day``."""
    by_day = snapshots.filter(IS_FETCHED).groupBy(
        *exprs("date(fetched_at) AS fetch_day")
    )
    return by_day.agg(
        *exprs(f"hll_sketch_agg(xxhash64(url), {_HLL_LOG_REGISTERS}) AS sketch")
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct URL counts using only the daily sketches."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
    return (
        exploded.groupBy(*exprs("date_add(fetch_day, age) AS fetch_day"))
        .agg(
            *exprs(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS urls_day",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS urls_week",
            )
        )
        .filter("urls_day IS NOT NULL")
    )


def estimate_unit_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 unit price per market. Each is an observed price, not interpolated."""
    quantiles = (
        f"percentile_approx(unit_price, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    by_market = (
        priced_ads(listings).filter("location IS NOT NULL").groupBy(*MARKET_KEYS)
    )
    return by_market.agg(
        *exprs("count(*) AS n_ads", f"{quantiles} AS prices")
    ).selectExpr(
        *MARKET_KEYS,
        "n_ads",
        "prices[0] AS p10",
        "prices[1] AS p50",
        "prices[2] AS p90",
    )


def find_most_fetched_urls(snapshots: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find URLs that exceed ``min_share`` of a day's rows, as estimated by a frequent-items sketch."""
    top_k = int(1 / min_share) + 1
    daily_top_urls = snapshots.groupBy(*exprs("date(fetched_at) AS fetch_day")).agg(
        *exprs(
            "count(*) AS n_rows",
            f"approx_top_k(url, {top_k}, {_MAX_TRACKED_URLS}) AS top",
        )
    )
    candidates = daily_top_urls.selectExpr(
        "fetch_day", "inline(top) AS (url, est_rows)", "n_rows"
    )
    return candidates.filter(f"est_rows > {min_share}D * n_rows")
