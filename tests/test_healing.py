"""Tests for detecting and repairing store corruption in place. All corruption is synthetic."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from homesift.cli import main
from homesift.operators.skew import (
    ROWS_PER_TASK,
    materialize_with_stats,
    anti_join_history,
)
from homesift.plans.healing import find_faults, repair_store
from homesift.plans.maintenance import back_up_listings, compact, compact_recent
from homesift.plans.merge import merge_ads
from homesift.sources.backup import write_backup
from homesift.sources.listing_store import (
    AD_KEYS,
    INHERITED_URLS,
    LEDGER,
    LISTINGS,
    ensure_inherited_urls,
    read_attempted_urls,
    create_store,
)
from homesift.sources.store import Store, Table
from tests.damage import CORRUPTION_MODES, first_data_file, delete_folder
from tests.helpers import collect_sorted_column, override_spark_conf

PRICES = Table("prices", {"id": "bigint", "price": "bigint"}, ["id"])


def corrupt_column_values(folder: Path, column: str = "listing_id") -> None:
    """Alter a column's values, leaving a valid Parquet file with the same row count."""
    file = first_data_file(folder)
    arrow_table = pq.read_table(file)
    index = arrow_table.column_names.index(column)
    pq.write_table(
        arrow_table.set_column(index, column, pc.add(arrow_table[column], 1000)), file
    )
    (folder / f".{file.name}.crc").unlink()


EXPECTED_STATUS_BY_CORRUPTION = {
    "flipped": "unreadable",
    "values changed": "changed",
    "file lost": "changed",
    "file doubled": "changed",
    "folder lost": "missing",
}


def get_table_folders(store: Store, table: Table = LISTINGS) -> list[Path]:
    return [Path(store.locate(folder)) for folder in store.folders(table)]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create a store with 60 listings in three folders, the last written after the backup."""
    store = Store(spark, f"{tmp_path}/my store")
    for start_id in (0, 20, 40):
        if start_id == 40:
            back_up_listings(store)
        store.add(
            LISTINGS, spark.range(start_id, start_id + 20, 1, 2).toDF("listing_id")
        )
    store.commit()
    return Store(spark, store.path)


@pytest.mark.parametrize("damage", EXPECTED_STATUS_BY_CORRUPTION)
def test_repair_replaces_only_corrupt_folder_and_keeps_latest_run(store, damage):
    first, second, third = get_table_folders(store)
    CORRUPTION_MODES.get(damage, corrupt_column_values)(second)
    (fault,), remaining = repair_store(store)
    assert (fault.folder, fault.kind, remaining) == (
        f"listings/{second.name}",
        EXPECTED_STATUS_BY_CORRUPTION[damage],
        [],
    )

    reopened = Store(store.spark, store.path)
    assert get_table_folders(reopened)[::2] == [
        first,
        third,
    ] and second not in get_table_folders(reopened)
    assert collect_sorted_column(reopened.read(LISTINGS), "listing_id") == list(
        range(60)
    )


def test_corrupt_folders_without_valid_backup_are_reported_and_unchanged(store):
    assert repair_store(store) == ([], [])
    first, _, third = before = get_table_folders(store)
    for folder in (
        first,
        third,
        get_table_folders(Store(store.spark, f"{store.path}/backup"))[0],
    ):
        corrupt_column_values(folder)
    with pytest.raises(
        SystemExit, match=f"changed: .*{first.name}\nchanged: .*{third.name}"
    ):
        main(["heal", store.path])
    reopened = Store(store.spark, store.path)
    assert (get_table_folders(reopened), reopened.version) == (before, 1)


def test_backup_and_compaction_reject_corrupt_values(store):
    corrupt_column_values(get_table_folders(store)[-1])
    store.add(LISTINGS, store.spark.range(60, 80).toDF("listing_id"))
    for job in (back_up_listings, compact_recent):
        with pytest.raises(OSError, match="no longer has the rows"):
            job(store)
    with pytest.raises(OSError, match="no longer has the rows"):
        compact(Store(store.spark, store.path))


def test_repair_preserves_layer_precedence(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    backup_path = f"{tmp_path}/copy"
    for price in range(3):
        store.add(
            PRICES, spark.range(price, 3, 1, 1).selectExpr("id", f"{price} AS price")
        )
    store.commit()
    write_backup(store, PRICES, backup_path)
    corrupt_column_values(get_table_folders(store, PRICES)[1], "price")
    with pytest.raises(OSError, match="no longer has the rows"):
        compact(Store(spark, store.path))
    assert not repair_store(store, backup_path).remaining
    assert collect_sorted_column(store.read(PRICES), "price") == [0, 1, 2]


def test_repair_rebuilds_url_filter_with_false_negatives(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    urls = spark.range(2000).selectExpr("string(id) AS url")
    batch = materialize_with_stats(urls)
    with override_spark_conf(spark, {ROWS_PER_TASK: "500"}):
        store.add(LEDGER, urls)
        first_data_file(get_table_folders(store, LEDGER)[0] / "_filter/blocks").unlink()
        assert (
            anti_join_history(batch, read_attempted_urls(store, batch), ["url"]).count()
            > 0
        )
        assert [fault.kind for fault in repair_store(store).mended] == ["bad_filter"]
    assert (
        anti_join_history(batch, read_attempted_urls(store, batch), ["url"]).count()
        == 0
    )
    assert find_faults(store) == []


def test_repair_rebuilds_derived_tables_without_backup(spark, tmp_path):
    ledger_df = spark.range(3).selectExpr("' /ad/' || id AS url", "id AS run_id")
    ledger_df.write.parquet(f"{tmp_path}/lines")
    store = create_store(spark, f"{tmp_path}/store", ledger=f"{tmp_path}/lines")
    ensure_inherited_urls(store)
    merge_ads(
        store,
        spark.range(2).selectExpr("id AS record_id", "string(id) AS code"),
        ["code"],
    )
    for table in (AD_KEYS, INHERITED_URLS):
        delete_folder(*get_table_folders(store, table))

    repaired, remaining = repair_store(store)
    assert (len(repaired), remaining) == (2, [])
    assert collect_sorted_column(store.read(AD_KEYS), "ad_key") == ["code:0", "code:1"]
    assert collect_sorted_column(store.read(INHERITED_URLS), "url") == [
        "/ad/0",
        "/ad/1",
        "/ad/2",
    ]
