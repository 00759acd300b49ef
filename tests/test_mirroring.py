"""Tests for recovering a store from its mirror and resuming jobs. All corruption is synthetic."""

from pathlib import Path

import pytest

from homesift import schemas
from homesift.cli import main
from homesift.operators.skew import ROWS_PER_TASK, materialize_with_stats
from homesift.plans import mirroring
from homesift.plans.healing import find_faults, repair_store
from homesift.plans.ingest import ingest_by_day
from homesift.plans.maintenance import back_up_listings, default_backup_path
from homesift.plans.mirroring import mirror_store, recover_store
from homesift.sources.backup import DamagedBackupError, write_backup
from homesift.sources.listing_store import (
    LEDGER,
    LISTINGS,
    read_attempted_urls,
    create_store,
)
from homesift.sources.store import Store, Table
from homesift.streaming.feeds import create_store_writer
from tests.damage import CORRUPTION_MODES
from tests.helpers import collect_sorted_column, create_df, override_spark_conf
from tests.test_ingest import (
    EXPECTED_RUN_COUNTS,
    FIRST_CRAWL,
    SECOND_CRAWL,
    THIRD_CRAWL,
    make_crawls_df,
    get_run_counts,
)
from tests.test_open_crawls import NUMBERS, LandingFolder, collect_table_contents

PRICES = Table("prices", {"id": "bigint", "price": "bigint"}, ["id"])


def get_table_folders(store: Store, table: Table) -> list[Path]:
    return [Path(store.locate(folder)) for folder in store.folders(table)]


def collect_store_contents(store: Store) -> dict:
    return {
        table.name: collect_table_contents(store.read(table))
        for table in store.tables()
    }


def ingest_numbers(landing: LandingFolder, path: str) -> list[int]:
    """Ingest pending files and return the stored IDs. Reprocessed files produce duplicates."""
    writer = create_store_writer(
        landing.stream,
        path,
        "copy",
        lambda store, batch_df: store.add(NUMBERS, batch_df),
    )
    writer.start().awaitTermination()
    return collect_sorted_column(
        Store(landing.stream.sparkSession, path).read(NUMBERS), "id"
    )


@pytest.fixture
def mirror(tmp_path) -> str:
    return f"{tmp_path}/the mirror"


@pytest.fixture
def prices(spark, tmp_path) -> Store:
    """Create a store with three layers, each holding the latest record for one ID."""
    store = Store(spark, f"{tmp_path}/old")
    for price in range(3):
        store.add(
            PRICES, spark.range(price, 3, 1, 1).selectExpr("id", f"{price} AS price")
        )
    store.commit()
    return store


def test_ingest_on_recovered_store_matches_original(spark, tmp_path, mirror):
    old_path = f"{tmp_path}/old"
    new_path = f"{tmp_path}/new"
    ingest_by_day(make_crawls_df(spark, FIRST_CRAWL), old_path)
    main(["mirror", old_path, mirror])
    main(["recover", mirror, new_path])

    snapshots = make_crawls_df(spark, FIRST_CRAWL, SECOND_CRAWL, THIRD_CRAWL)
    original, recovered = (
        ingest_by_day(snapshots, path) for path in (old_path, new_path)
    )
    assert get_run_counts(recovered) == EXPECTED_RUN_COUNTS
    assert collect_store_contents(recovered) == collect_store_contents(original)


@pytest.mark.parametrize("n_batches_meanwhile", [0, 2])
def test_recovered_stream_reads_only_files_missing_from_mirror(
    spark, tmp_path, mirror, n_batches_meanwhile
):
    landing = LandingFolder(spark, tmp_path, NUMBERS.schema)
    old_path = f"{tmp_path}/old"
    for row_id in range(2 + n_batches_meanwhile):
        landing.receive({"id": row_id})
        ingest_numbers(landing, old_path)
        if row_id == 1:
            store_snapshot = Store(spark, old_path)
    mirror_store(store_snapshot, mirror)
    landing.receive({"id": 2 + n_batches_meanwhile})

    recovered = recover_store(spark, mirror, f"{tmp_path}/new")
    assert collect_sorted_column(recovered.read(NUMBERS), "id") == [0, 1]
    assert ingest_numbers(landing, recovered.path) == list(
        range(3 + n_batches_meanwhile)
    )

    next(Path(mirror).glob("checkpoints/*/copy/sources/0/0")).unlink()
    with pytest.raises(OSError, match="not as they were written"):
        recover_store(spark, mirror, f"{tmp_path}/newer")


def test_mirror_copies_only_new_and_corrupt_folders_and_preserves_layer_order(
    prices, mirror
):
    spark = prices.spark
    new_path = f"{prices.path}-new"
    mirror_store(prices, mirror)
    first, second, third = get_table_folders(Store(spark, mirror), PRICES)
    CORRUPTION_MODES["flipped unnoticed"](second)
    with pytest.raises(DamagedBackupError):
        recover_store(spark, mirror, new_path)

    prices.add(PRICES, spark.range(1).selectExpr("id", "7 AS price"))
    prices.commit()
    assert [corruption.fault for corruption in mirror_store(prices, mirror)] == [
        "changed"
    ]
    mirror_folders = get_table_folders(Store(spark, mirror), PRICES)
    assert mirror_folders[::2] == [first, third] and second not in mirror_folders
    assert collect_sorted_column(
        recover_store(spark, mirror, new_path).read(PRICES), "price"
    ) == [1, 2, 7]


def test_recovery_needs_no_external_files_and_reindexes_ledger(spark, tmp_path, mirror):
    listings = create_df(
        spark, schemas.LISTINGS, ({"listing_id": listing_id} for listing_id in range(5))
    )
    listings.write.parquet(f"{tmp_path}/listings")
    store = create_store(spark, f"{tmp_path}/old", f"{tmp_path}/listings")
    urls = spark.range(2000).selectExpr("string(id) AS url")
    with override_spark_conf(spark, {ROWS_PER_TASK: "500"}):
        store.add(LEDGER, urls)
        store.commit()
        mirror_store(store, mirror)
        CORRUPTION_MODES["folder lost"](tmp_path / "listings")
        recovered = recover_store(spark, mirror, f"{tmp_path}/new")

    assert collect_sorted_column(recovered.read(LISTINGS), "listing_id") == list(
        range(5)
    )
    attempted_urls = read_attempted_urls(
        recovered, materialize_with_stats(urls.filter("url = '7'"))
    )
    assert len(attempted_urls.inputFiles()) == 1 and "7" in collect_sorted_column(
        attempted_urls, "url"
    )
    assert find_faults(recovered) == []


def test_repairs_ledger_from_mirror(spark, tmp_path, mirror):
    store = Store(spark, f"{tmp_path}/old")
    store.add(LEDGER, spark.range(3).selectExpr("string(id) AS url"))
    store.commit()
    mirror_store(store, mirror)
    CORRUPTION_MODES["folder lost"](*get_table_folders(store, LEDGER))

    assert [fault.kind for fault in repair_store(store).remaining] == ["missing"]
    main(["heal", store.path, "--mirror", mirror])
    assert collect_sorted_column(Store(spark, store.path).read(LEDGER), "url") == [
        "0",
        "1",
        "2",
    ]


def test_interrupted_recovery_commits_nothing_and_can_be_retried(
    spark, tmp_path, mirror
):
    landing = LandingFolder(spark, tmp_path, NUMBERS.schema)
    old_path = f"{tmp_path}/a"
    new_path = f"{tmp_path}/b"
    landing.receive({"id": 0})
    ingest_numbers(landing, old_path)
    mirror_store(Store(spark, old_path), mirror)

    def raise_connection_error(*_: object) -> None:
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(mirroring, "require_same_rows", raise_connection_error)
        recover_store(spark, mirror, new_path)
    assert Store(spark, new_path).tables() == []
    assert ingest_numbers(landing, recover_store(spark, mirror, new_path).path) == [0]


def test_unrelated_store_cannot_overwrite_mirror(prices, tmp_path, mirror):
    spark = prices.spark
    unrelated_store = Store(prices.spark, f"{tmp_path}/fresh")
    mirror_store(prices, mirror)
    unrelated_store.add(PRICES, spark.range(1))
    unrelated_store.commit()
    with pytest.raises(FileExistsError, match="mirror of another store"):
        mirror_store(unrelated_store, mirror)

    recovered = recover_store(spark, mirror, f"{tmp_path}/new")
    assert [mirror_store(recovered, mirror) for _ in range(2)] == [[], []]
    with pytest.raises(FileExistsError, match="mirror of another store"):
        mirror_store(prices, mirror)


def test_invalid_sources_and_destinations_are_rejected_without_writing(
    prices, tmp_path, mirror
):
    spark = prices.spark
    prices.add(LISTINGS, spark.range(1).toDF("listing_id"))
    prices.commit()
    mirror_store(prices, mirror)
    other_store = recover_store(spark, mirror, f"{tmp_path}/other")
    write_backup(prices, PRICES, f"{tmp_path}/partial")
    before = sorted(tmp_path.rglob("*"))

    with pytest.raises(ValueError, match="lost together"):
        mirror_store(prices, default_backup_path(prices))
    with pytest.raises(FileExistsError, match="not a safety copy"):
        mirror_store(prices, other_store.path)
    with pytest.raises(FileNotFoundError, match="no store"):
        mirror_store(Store(spark, f"{tmp_path}/mistyped"), mirror)
    with pytest.raises(FileExistsError, match="also holds a copy of prices"):
        back_up_listings(prices, mirror)
    with pytest.raises(FileExistsError, match="already a store"):
        recover_store(spark, mirror, other_store.path)
    with pytest.raises(FileNotFoundError, match="not a mirror"):
        recover_store(spark, f"{tmp_path}/partial", f"{tmp_path}/new")
    assert sorted(tmp_path.rglob("*")) == before
