"""Tests for exactly-once processing and late-data handling in streaming jobs."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from homesift import schemas
from homesift.plans.ingest import ingest
from homesift.plans.maintenance import restore_listings
from homesift.sources.listing_store import LISTINGS
from homesift.sources.store import Store, Table
from homesift.streaming import crawls, records
from homesift.streaming.feeds import read_file_stream, create_store_writer
from homesift.streaming.replay import run_deliveries, replay
from tests.helpers import (
    create_arrow_table,
    collect_sorted_column,
    create_df,
    collect_rows,
)
from tests.site import BASE_URL, make_ad_page, make_index_page, make_snapshot

NUMBERS = Table("numbers", {"id": "bigint"})


def make_deliveries_df(spark, schema, *batches):
    rows = (
        {**row, "delivery": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    )
    return create_df(spark, {**schema, "delivery": "int"}, rows)


@pytest.mark.parametrize("commit_succeeded", [False, True])
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, commit_succeeded
):
    (tmp_path / "landing").mkdir()
    for batch_id in range(3):
        path = tmp_path / "landing" / f"{batch_id}.parquet"
        pq.write_table(create_arrow_table(NUMBERS.schema, [{"id": batch_id}]), path)
    stream = read_file_stream(spark, NUMBERS.schema, f"{tmp_path}/landing", max_files=1)
    writer = create_store_writer(
        stream, f"{tmp_path}/store", "copy", lambda store, df: store.add(NUMBERS, df)
    )
    original_commit = Store.commit

    def crash_on_commit(store: Store) -> None:
        if commit_succeeded:
            original_commit(store)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", crash_on_commit)
        writer.start().awaitTermination()
    for _ in range(2):
        writer.start().awaitTermination()
    assert collect_sorted_column(
        Store(spark, f"{tmp_path}/store").read(NUMBERS), "id"
    ) == [0, 1, 2]


def test_single_partition_batch_is_read_by_multiple_tasks(spark, tmp_path):
    def create_writer(stream, path):
        partition_id_expr = "spark_partition_id() AS id"
        return create_store_writer(
            stream,
            path,
            "tasks",
            lambda store, df: store.add(NUMBERS, df.selectExpr(partition_id_expr)),
        )

    text_expr = "sha2(string(id), 512) AS text"
    input_df = spark.range(0, 160_000, 1, 1).selectExpr(text_expr, "0 AS delivery")
    partition_ids_df = replay(input_df, create_writer, str(tmp_path)).read(NUMBERS)
    assert partition_ids_df.count() == 160_000
    assert partition_ids_df.distinct().count() >= 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_batch_is_scanned_once_for_links_and_once_for_ads(spark, tmp_path):
    landing_path = f"{tmp_path}/landing"
    store_path = f"{tmp_path}/store"
    pages = [
        make_index_page(1, 1, "/a", "/b"),
        make_ad_page(1, "/a", code="A"),
        make_ad_page(1, "/c", code="C"),
    ]
    create_df(spark, schemas.PAGE_SNAPSHOTS, pages).write.parquet(landing_path)
    query = crawls.ingest_crawls(
        read_file_stream(spark, schemas.PAGE_SNAPSHOTS, landing_path), store_path
    ).start()
    query.awaitTermination()
    assert collect_sorted_column(Store(spark, store_path).read(LISTINGS), "code") == [
        "A"
    ]
    assert sum(
        progress["numInputRows"] for progress in query.recentProgress
    ) == 2 * len(pages)


def test_crawl_split_across_batches_is_fully_ingested(spark, tmp_path):
    landing_path = f"{tmp_path}/landing zone"
    store_path = f"{tmp_path}/store"
    batches = [
        [
            make_index_page(1, 1, "/a", "/b"),
            make_ad_page(1, "/a", code="A"),
            make_ad_page(1, "/c", code="C"),
        ],
        [make_index_page(1, 2, "/c"), make_ad_page(1, "/b", code="B")],
    ]
    for batch_id, batch in enumerate(batches):
        create_df(spark, schemas.PAGE_SNAPSHOTS, batch).write.parquet(
            f"{landing_path}/{batch_id}"
        )
        stream = read_file_stream(spark, schemas.PAGE_SNAPSHOTS, landing_path)
        crawls.ingest_crawls(
            stream, store_path, in_pieces=True
        ).start().awaitTermination()
    assert collect_sorted_column(Store(spark, store_path).read(LISTINGS), "code") == [
        "A",
        "B",
        "C",
    ]


def test_restart_merges_records_rolled_back_by_restore(spark, tmp_path):
    offer = {"transaction": "Πώληση", "area": "50", "price": "500"}
    batches = (
        [{**offer, "record_id": record_id, "code": code}]
        for record_id, code in enumerate("AB")
    )
    input_df = make_deliveries_df(spark, schemas.RAW_LISTINGS, *batches)
    path = str(tmp_path)
    writer = run_deliveries(input_df, records.merge_records, path)
    restore_listings(Store(spark, path))
    assert collect_sorted_column(Store(spark, path).read(LISTINGS), "code") == ["A"]
    writer.start().awaitTermination()
    assert collect_sorted_column(Store(spark, path).read(LISTINGS), "code") == [
        "A",
        "B",
    ]


def test_late_price_record_is_ordered_by_event_time(spark, tmp_path):
    def make_record(day: int, price: str):
        offer = {"code": "A", "transaction": "Πώληση", "area": "50", "price": price}
        return {**offer, "record_id": -day, "fetched_at": datetime(2025, 1, day)}

    input_df = make_deliveries_df(
        spark,
        schemas.RAW_LISTINGS,
        [make_record(1, "500"), make_record(3, "500")],
        [make_record(2, "400")],
    )
    [ad] = collect_rows(
        replay(input_df, records.track_prices, str(tmp_path)).read(
            records.TRACKED_PRICES
        )
    )
    assert (ad["current_price"], ad["lowest_price"]) == (500, 400)
    assert (ad["n_cuts"], ad["n_rises"]) == (1, 1)


def test_late_link_updates_or_retracts_match(spark, tmp_path):
    input_df = make_deliveries_df(
        spark,
        schemas.PAGE_SNAPSHOTS,
        [
            make_snapshot(1, "/moved", "", hours=24),
            make_snapshot(1, "/undone", "", hours=24.5),
        ],
        [make_index_page(1, 2, "/moved", "/undone", hours=23)],
        [make_index_page(1, 1, "/moved", "/undone", hours=0)],
    )
    [delay] = collect_rows(
        crawls.link_delays(replay(input_df, crawls.match_links_to_pages, str(tmp_path)))
    )
    assert (delay["url"], delay["delay_seconds"]) == (f"{BASE_URL}/moved", 24 * 3600)


def test_in_order_price_updates_do_not_read_history(spark, tmp_path):
    def process_batch(day: int, price: str) -> None:
        offer = {"code": "A", "transaction": "Πώληση", "area": "50", "price": price}
        record = {**offer, "record_id": day, "fetched_at": datetime(2025, 1, day)}
        create_df(spark, schemas.RAW_LISTINGS, [record]).write.parquet(
            f"{tmp_path}/landing/{day}"
        )
        stream = read_file_stream(spark, schemas.RAW_LISTINGS, f"{tmp_path}/landing")
        records.track_prices(stream, f"{tmp_path}/store").start().awaitTermination()

    process_batch(1, "500")
    for path in tmp_path.glob("store/asking_prices/*/*.parquet"):
        # Corrupt the history files so that any attempt to read them fails.
        path.write_text("not Parquet")
    process_batch(2, "400")
    [ad] = collect_rows(Store(spark, f"{tmp_path}/store").read(records.TRACKED_PRICES))
    assert (ad["first_price"], ad["current_price"]) == (500, 400)
    assert (ad["n_records"], ad["n_cuts"]) == (2, 1)


@pytest.mark.parametrize(
    ("job", "state", "result"),
    [
        (crawls.monitor_fetch_health, crawls.FETCH_RESULTS, crawls.HOURLY_HEALTH),
        (crawls.match_links_to_pages, crawls.SIGHTINGS, crawls.LINK_DELAYS),
    ],
    ids=["fetch health", "link delays"],
)
def test_new_crawl_does_not_read_state_files_of_previous_crawls(
    spark, tmp_path, job, state, result
):
    def process_batch(crawl_id: int) -> None:
        pages = [make_index_page(crawl_id, 1, "/a", hours=5 * crawl_id)]
        create_df(spark, schemas.PAGE_SNAPSHOTS, pages).write.parquet(
            f"{tmp_path}/landing/{crawl_id}"
        )
        stream = read_file_stream(spark, schemas.PAGE_SNAPSHOTS, f"{tmp_path}/landing")
        job(stream, f"{tmp_path}/store").start().awaitTermination()

    process_batch(1)
    assert (history_files := list(tmp_path.glob(f"store/{state.name}/*/*.parquet")))
    for path in history_files:
        # Corrupt the history files so that any attempt to read them fails.
        path.write_text("not Parquet")
    process_batch(2)
    assert Store(spark, f"{tmp_path}/store").read(result).count() == 2


def test_url_queue_reads_ledger_during_concurrent_ingest(spark, tmp_path):
    landing_path, store_path, queue_path = (
        f"{tmp_path}/{name}" for name in ("landing", "homes", "queue")
    )
    first_crawl = [make_index_page(1, 1, "/a"), make_ad_page(1, "/a", code="A")]
    ingest(create_df(spark, schemas.PAGE_SNAPSHOTS, first_crawl), store_path, 1)
    second_crawl = [
        make_index_page(2, 1, "/a", "/b", "/c"),
        make_ad_page(2, "/b", code="B"),
    ]
    create_df(spark, schemas.PAGE_SNAPSHOTS, second_crawl).write.parquet(landing_path)

    stream = read_file_stream(spark, schemas.PAGE_SNAPSHOTS, landing_path)
    ingest_query = crawls.ingest_crawls(stream, store_path).start()
    queue_query = crawls.queue_new_urls(
        stream, queue_path, ledger_store=store_path
    ).start()
    ingest_query.awaitTermination()
    queue_query.awaitTermination()
    assert collect_sorted_column(Store(spark, store_path).read(LISTINGS), "code") == [
        "A",
        "B",
    ]
    queued_urls = set(
        collect_sorted_column(Store(spark, queue_path).read(crawls.URL_QUEUE), "url")
    )
    assert queued_urls - {f"{BASE_URL}/b"} == {f"{BASE_URL}/c"}
