"""Tests that a backup detects and repairs simulated corruption in the previous backup."""

from pathlib import Path

import pytest

from homesift.plans.maintenance import back_up_listings, restore_listings
from homesift.sources.backup import (
    DamagedBackupError,
    find_damaged_files,
    open_backup,
    write_backup,
)
from homesift.sources.listing_store import LISTINGS
from homesift.sources.store import Store, Table
from tests.damage import (
    CORRUPTION_MODES,
    first_data_file,
    flip_bit,
    flip_bit_and_remove_checksum,
    delete_folder,
)
from tests.helpers import collect_sorted_column


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create and back up a store with 60 listings in three folders of two files each."""
    store = Store(spark, f"{tmp_path}/my store")
    for start_id in (0, 20, 40):
        store.add(
            LISTINGS, spark.range(start_id, start_id + 20, 1, 2).toDF("listing_id")
        )
    store.commit()
    assert back_up_listings(store) == []
    return store


def open_backup_store(store: Store) -> Store:
    return open_backup(store.spark, f"{store.path}/backup")


def get_backup_folders(store: Store) -> list[Path]:
    return [
        Path(store.path, "backup", folder)
        for folder in open_backup_store(store).folders(LISTINGS)
    ]


@pytest.mark.parametrize("damage", CORRUPTION_MODES)
def test_backup_recopies_only_corrupt_folder_and_restore_succeeds(store, damage):
    first, second, third = get_backup_folders(store)
    CORRUPTION_MODES[damage](second)
    with pytest.raises(DamagedBackupError):
        restore_listings(store)
    assert Store(store.spark, store.path).version == 1 and not store.unused_folders()

    assert {file.folder for file in back_up_listings(store)} == {
        f"listings/{second.name}"
    }
    assert get_backup_folders(store)[::2] == [
        first,
        third,
    ] and second not in get_backup_folders(store)
    restore_listings(store)
    assert collect_sorted_column(store.read(LISTINGS), "listing_id") == list(range(60))


@pytest.mark.parametrize("n_torn", [1, 2])
def test_backup_with_truncated_manifests_is_replaced(store, n_torn):
    back_up_listings(store)
    for manifest in sorted(Path(store.path).glob("backup/manifests/*.json"))[-n_torn:]:
        manifest.write_text('{"version": ')
    back_up_listings(store)
    restore_listings(store)
    assert collect_sorted_column(store.read(LISTINGS), "listing_id") == list(range(60))


def test_backup_checks_all_file_metadata_but_scrubs_incrementally(store):
    path, (first, second, third) = f"{store.path}/backup", get_backup_folders(store)
    total_bytes = sum(
        file.stat().st_size for file in Path(path).glob("listings/*/*.parquet")
    )
    first_data_file(first).unlink()
    for folder in (second, third):
        flip_bit_and_remove_checksum(folder)
    first_data_file(second).touch()

    repairs = [
        write_backup(store, LISTINGS, path, scrub_bytes=total_bytes // 3)
        for _ in range(4)
    ]
    first_run_faults = {Path(path, file.folder): file.fault for file in repairs[0]}
    assert (first_run_faults[first], first_run_faults[second]) == ("missing", "changed")
    assert sum(map(len, repairs)) == 3 and not find_damaged_files(
        open_backup_store(store)
    )

    flip_bit(get_backup_folders(store)[0])
    assert (
        sum(len(write_backup(store, LISTINGS, path, scrub_bytes=1)) for _ in range(2))
        == 0
    )


def test_source_with_missing_file_does_not_overwrite_backup(store):
    store.add(LISTINGS, store.spark.range(60, 80, 1, 2).toDF("listing_id"))
    first_data_file(Path(store.locate(store.folders(LISTINGS)[-1]))).unlink()
    with pytest.raises(OSError, match="no longer has the rows"):
        back_up_listings(store)
    assert collect_sorted_column(
        open_backup_store(store).read(LISTINGS), "listing_id"
    ) == list(range(60))


def test_recopied_layer_preserves_upsert_order(spark, tmp_path):
    prices = Table("prices", {"id": "bigint", "price": "int"}, ["id"])
    path = f"{tmp_path}/copy"
    store = Store(spark, f"{tmp_path}/store")
    for price in range(3):
        store.add(prices, spark.range(price, 3).selectExpr("id", f"{price} AS price"))
    write_backup(store, prices, path)
    delete_folder(Path(path, open_backup(spark, path).folders(prices)[1]))
    assert write_backup(store, prices, path)
    assert collect_sorted_column(open_backup(spark, path).read(prices), "price") == [
        0,
        1,
        2,
    ]
