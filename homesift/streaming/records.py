"""Streaming jobs over raw ad records. Each returns a writer for the caller to start."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from homesift.analytics.market import find_bargains, compute_benchmarks
from homesift.functions.sql import exprs, with_columns
from homesift.operators.cleaning import clean_offers, validate
from homesift.operators.history import (
    RECORD_ORDER,
    extract_asking_prices,
    get_surrounding_prices,
    update_price_summaries,
)
from homesift.operators.skew import materialize_with_stats
from homesift.plans.maintenance import back_up_before_run
from homesift.plans.merge import merge_ads
from homesift.plans.records import clean_or_quarantine_records
from homesift.sources.listing_store import MERGE_JOB
from homesift.sources.store import Store, Table
from homesift.streaming.feeds import create_store_writer
from homesift.wording import GREEK_VOCABULARY, Vocabulary

ASKING_PRICES = Table(
    "asking_prices",
    {
        "ad_key": "string",
        "fetched_at": "timestamp_ntz",
        "record_id": "bigint",
        "price": "double",
    },
)
TRACKED_PRICES = Table(
    "tracked_prices",
    {
        "ad_key": "string",
        "first_price": "double",
        "current_price": "double",
        "lowest_price": "double",
        "last_seen": "timestamp_ntz",
        "last_record_id": "bigint",
        "n_records": "bigint",
        "n_cuts": "bigint",
        "n_rises": "bigint",
    },
    key=("ad_key",),
    searched_by=("ad_key",),
)
ALERTS = Table(
    "alerts",
    {
        "record_id": "bigint",
        "code": "string",
        "transaction": "string",
        "location": "string",
        "unit_price": "double",
        "benchmark": "double",
        "price_ratio": "double",
    },
)


def clean_records(
    records: DataFrame, store_path: str, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataStreamWriter:
    """Clean or quarantine each record. Both tables commit atomically, so row counts reconcile."""
    return create_store_writer(
        records,
        store_path,
        "clean",
        partial(clean_or_quarantine_records, vocabulary=vocabulary),
    )


def merge_records(
    records: DataFrame, store_path: str, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataStreamWriter:
    """Clean the records and append the first record of each new ad to the listings table.

    The listings are backed up before every micro-batch, so a restore rolls back only the last one.
    """

    def process_batch(store: Store, ads: DataFrame) -> None:
        back_up_before_run(store)
        merge_ads(store, ads, ["record_id"])

    return create_store_writer(
        clean_offers(validate(records), vocabulary),
        store_path,
        MERGE_JOB,
        process_batch,
    )


def track_prices(records: DataFrame, store_path: str) -> DataStreamWriter:
    """Upsert price summaries into ``TRACKED_PRICES`` for the ads in each micro-batch.

    In-order prices update the ad's summary incrementally. A late-arriving price may fall between
    any two stored prices, so the full history is retained but reread only for ads with late data.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        history_folders = store.folders(ASKING_PRICES)
        prices = store.add(ASKING_PRICES, batch_df)
        changed_ads = materialize_with_stats(
            prices.groupBy("ad_key").agg(*exprs(f"min({RECORD_ORDER}) AS since"))
        )
        last_record_cols = ("last_seen AS fetched_at", "last_record_id AS record_id")
        summaries = store.read_matching(TRACKED_PRICES, changed_ads).join(
            changed_ads.rows, "ad_key"
        )
        summaries = with_columns(
            summaries, is_late=f"since < struct({', '.join(last_record_cols)})"
        )
        summaries = materialize_with_stats(summaries, figures=["count_if(is_late)"])

        in_order_ads = summaries.rows.filter("NOT is_late")
        surrounding_prices = in_order_ads.selectExpr(
            "ad_key", *last_record_cols, "current_price AS price"
        )
        if summaries.figures[0]:
            late_ads = summaries._replace(
                rows=summaries.rows.filter("is_late").select("ad_key", "since")
            )
            history = store.read_files(ASKING_PRICES, history_folders)
            surrounding_prices = surrounding_prices.unionByName(
                get_surrounding_prices(history, late_ads)
            )
        store.add(
            TRACKED_PRICES,
            update_price_summaries(summaries.rows, prices, surrounding_prices),
        )

    return create_store_writer(
        extract_asking_prices(records), store_path, "prices", process_batch
    )


def alert_on_bargains(
    records: DataFrame,
    store_path: str,
    listings: DataFrame,
    vocabulary: Vocabulary = GREEK_VOCABULARY,
) -> DataStreamWriter:
    """Append offers priced far below the ``listings`` in the same location to ``ALERTS``.

    The benchmarks are computed once, when the job is set up.
    """
    benchmarks = materialize_with_stats(compute_benchmarks(listings))

    def process_batch(store: Store, offers: DataFrame) -> None:
        store.add(ALERTS, find_bargains(offers, benchmarks))

    columns = ("record_id", "code", "transaction", "location", "price", "area")
    offers = clean_offers(validate(records), vocabulary).select(*columns)
    return create_store_writer(offers, store_path, "bargains", process_batch)
