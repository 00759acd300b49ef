"""Tests for incremental crawl ingestion and for batch rollback and reprocessing."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from homesift import schemas
from homesift.operators import discovery
from homesift.plans import ingest
from homesift.plans.maintenance import restore_listings
from homesift.plans.open_crawls import (
    close_crawls,
    read_pending_links,
    read_unmatched_pages,
)
from homesift.sources.listing_store import (
    LEDGER,
    LISTINGS,
    REJECTS,
    RUNS,
    UNMATCHED_PAGES,
)
from homesift.sources.store import Store, Table
from homesift.sources.stream_progress import roll_back_batches
from homesift.streaming.crawls import ingest_crawls
from homesift.streaming.feeds import read_file_stream, create_store_writer
from tests.helpers import (
    create_arrow_table,
    collect_sorted_column,
    create_df,
    collect_rows,
    override_spark_conf,
)
from tests.site import BASE_URL, make_ad_page, make_index_page

NUMBERS = Table("numbers", {"id": "bigint"})


class LandingFolder:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, spark, folder: Path, schema=schemas.PAGE_SNAPSHOTS) -> None:
        self._folder = folder / "landing"
        self._schema = schema
        self._folder.mkdir()
        self.stream = read_file_stream(spark, schema, str(self._folder))

    def receive(self, *rows) -> Path:
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(self._schema, rows), self._folder / ".unfinished"
        )
        return (self._folder / ".unfinished").rename(path)


def collect_table_contents(*dfs) -> list[list[str]]:
    return [sorted(map(repr, collect_rows(df))) for df in dfs]


def collect_url_paths(df) -> list[str]:
    return [url.removeprefix(BASE_URL) for url in collect_sorted_column(df, "url")]


def test_incremental_crawl_parses_each_page_once(spark, tmp_path, monkeypatch):
    index_pages = [
        make_index_page(1, n + 1, *(f"/{n}/{m}" for m in range(6)), "/hot")
        for n in range(6)
    ]
    index_pages += [make_index_page(1, 7), make_index_page(1, 8, "/beyond-the-end")]
    linked_paths = [f"/{n}/{m}" for n in range(6) for m in range(5)] + ["/hot"]
    ad_pages = [
        make_ad_page(1, path, code=path, price="x" if "3" in path else "9")
        for path in linked_paths
    ]
    pages = [
        *index_pages,
        *ad_pages,
        *ad_pages[:5],
        make_ad_page(1, "/beyond-the-end"),
        make_ad_page(1, "/unlinked"),
    ]
    Random(0).shuffle(pages)
    batch_store = ingest.ingest(
        create_df(spark, schemas.PAGE_SNAPSHOTS, pages), f"{tmp_path}/whole", 1
    )

    parsed_urls = []
    for module, name in ((ingest, "parse_ads"), (discovery, "with_card_hrefs")):

        def parse_spy(pages_df, *rules, parse=getattr(module, name)):
            parsed_urls.extend(collect_sorted_column(pages_df, "url"))
            return parse(pages_df, *rules)

        monkeypatch.setattr(module, name, parse_spy)

    landing = LandingFolder(spark, tmp_path)
    writer = ingest_crawls(landing.stream, f"{tmp_path}/store", in_pieces=True)
    for batch_id in range(20):
        file = landing.receive(*pages[batch_id::20])
        writer.start().awaitTermination()
        # Corrupt the processed file so that any attempt to reread it fails.
        file.write_text("not Parquet")

    def collect_results(store: Store) -> list[list[str]]:
        return collect_table_contents(
            *(store.read(table).drop("run_id") for table in (LISTINGS, LEDGER, REJECTS))
        )

    store = Store(spark, f"{tmp_path}/store")
    assert sorted(parsed_urls) == sorted(page["url"] for page in index_pages + ad_pages)
    assert collect_results(store) == collect_results(batch_store)
    assert collect_url_paths(read_pending_links(store)) == [
        *(f"/{n}/5" for n in range(6)),
        "/beyond-the-end",
    ]
    assert collect_url_paths(read_unmatched_pages(store)) == [
        "/beyond-the-end",
        "/unlinked",
    ]
    assert max(len(store.folders(table)) for table in store.tables()) <= 7


def test_restart_after_restore_matches_uninterrupted_stream(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    path = f"{tmp_path}/store"
    writer = ingest_crawls(landing.stream, path, in_pieces=True)

    def collect_store_state() -> list[list[str]]:
        store = Store(spark, path)
        dfs = map(store.read, (LISTINGS, LEDGER, REJECTS, RUNS))
        return collect_table_contents(
            *dfs,
            read_pending_links(store),
            read_unmatched_pages(store).drop("batch_no"),
        )

    batches = [
        [
            make_index_page(1, 1, "/a", "/b"),
            make_ad_page(1, "/a", code="A"),
            make_ad_page(1, "/c", code="C"),
        ],
        [
            make_index_page(1, 2, "/c", "/d"),
            make_ad_page(1, "/b", price="x"),
            make_ad_page(2, "/e", code="E"),
        ],
    ]
    for batch in batches:
        state_before = collect_store_state()
        landing.receive(*batch)
        writer.start().awaitTermination()
        state_after = collect_store_state()
        restore_listings(Store(spark, path))
        assert collect_store_state() == state_before != state_after
        writer.start().awaitTermination()
        assert collect_store_state() == state_after

    store = Store(spark, path)
    assert collect_sorted_column(store.read(LISTINGS), "code") == ["A", "C"]
    close_crawls(store, before=date(2025, 3, 2))
    assert (
        collect_url_paths(read_pending_links(store)),
        collect_url_paths(store.read(UNMATCHED_PAGES)),
    ) == ([], ["/e"])


@pytest.fixture
def copying(spark, tmp_path):
    """Return a landing folder, a stream writer that copies IDs, and its processed batches."""
    landing = LandingFolder(spark, tmp_path, NUMBERS.schema)
    batches = []

    def copy_batch(store: Store, batch_df) -> None:
        batches.append(collect_sorted_column(store.add(NUMBERS, batch_df), "id"))

    return (
        landing,
        create_store_writer(landing.stream, f"{tmp_path}/store", "copy", copy_batch),
        batches,
    )


def withdraw(spark, path: str, previous_metadata: dict) -> None:
    store = Store(spark, path)
    roll_back_batches(store, "copy", previous_metadata)
    store.commit()


def test_restart_rereads_only_files_from_rolled_back_batches(spark, tmp_path, copying):
    landing, writer, batches = copying
    path, metadata_history = f"{tmp_path}/store", []
    with override_spark_conf(spark, {"spark.sql.streaming.minBatchesToRetain": "6"}):
        for batch_id in range(12):
            metadata_history.append(Store(spark, path).notes)
            landing.receive({"id": batch_id})
            writer.start().awaitTermination()

    withdraw(spark, path, metadata_history[8])
    for _ in range(2):
        writer.start().awaitTermination()
    withdraw(spark, path, metadata_history[8])
    landing.receive({"id": 12})
    writer.start().awaitTermination()
    assert batches[12:] == [[8, 9, 10, 11], [8, 9, 10, 11, 12]]

    withdraw(spark, path, metadata_history[2])
    with pytest.raises(RuntimeError, match="no longer remembers"):
        writer.start()


def test_running_stream_fails_on_concurrent_batch_rollback(spark, tmp_path, copying):
    landing, writer, batches = copying
    landing.receive({"id": 0})
    query = writer.trigger(processingTime="100 milliseconds").start()
    query.processAllAvailable()
    withdraw(spark, f"{tmp_path}/store", {})
    landing.receive({"id": 1})
    with pytest.raises(StreamingQueryException, match="Start the job again"):
        query.awaitTermination(60)
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [[0], [0, 1]]
