"""Tests for ingest run ordering, idempotency and failure handling."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from homesift import schemas
from homesift.operators.discovery import LINK_ORDER, find_new_links_by_run
from homesift.plans.ingest import ingest, ingest_by_day, record_attempts
from homesift.plans.maintenance import back_up_listings, compact, restore_listings
from homesift.sources.backup import DamagedBackupError
from homesift.sources.listing_store import LEDGER, LISTINGS, REJECTS, RUNS, create_store
from homesift.sources.store import Store
from tests.helpers import collect_sorted_column, create_df, collect_rows
from tests.site import (
    BASE_URL,
    make_ad_html,
    make_ad_page,
    make_index_page,
    make_snapshot,
    table,
)

FIRST_CRAWL = [
    *(
        make_index_page(1, 1, "/1", "/2"),
        make_index_page(1, 2, "/2", "/3"),
        make_index_page(1, 3),
    ),
    make_index_page(1, 4, "/beyond-the-end"),
    make_snapshot(1, "/1", make_ad_html(code="A") + table([("Κήπος:", "Ναι")])),
    make_ad_page(1, "/2", transaction="Ζήτηση για Αγορά"),
    make_snapshot(1, "/3", "gone", status=404),
    make_ad_page(1, "/beyond-the-end", code="Z"),
]
SECOND_CRAWL = [
    *(
        make_index_page(2, 1, "/1", "/3"),
        make_index_page(2, 2, "/4", "/5", "/6 ", "/7"),
        make_index_page(2, 3),
    ),
    make_ad_page(2, "/3", code="C"),
    make_ad_page(2, "/4", code="A", price="350"),
    *(make_ad_page(2, "/5"), make_ad_page(2, "/6 ")),
]
THIRD_CRAWL = [
    make_index_page(3, 1, "/6 ", "/7"),
    make_ad_page(3, "/6 "),
    make_ad_page(3, "/7", code="G"),
]

# Counts by run ID: (new URLs, pending, rejected, accepted, inserted).
EXPECTED_RUN_COUNTS = {1: (3, 0, 2, 1, 1), 2: (4, 1, 0, 3, 2), 3: (1, 0, 0, 1, 1)}


def make_crawls_df(spark, *crawls):
    return create_df(
        spark, schemas.PAGE_SNAPSHOTS, [page for crawl in crawls for page in crawl]
    )


def collect_column_by_path(df, column):
    return {row["url"].removeprefix(BASE_URL): row[column] for row in collect_rows(df)}


def get_run_counts(store):
    columns = ("new_urls", "pending", "rejected", "accepted", "inserted")
    return {
        run["run_id"]: tuple(map(run.get, columns))
        for run in collect_rows(store.read(RUNS))
    }


def read_file_contents(folder: Path):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_two_consecutive_runs_populate_new_store(spark, tmp_path):
    ingest(make_crawls_df(spark, FIRST_CRAWL), str(tmp_path), 1)
    store = ingest(make_crawls_df(spark, SECOND_CRAWL), str(tmp_path), 2)

    listings = store.read(LISTINGS)
    rejects = store.read(REJECTS)
    assert collect_column_by_path(listings, "price") == {
        "/1": 400,
        "/5": 400,
        "/6 ": 400,
    }
    assert collect_column_by_path(listings, "extra_attrs")["/1"] == [
        {"label": "Κήπος:", "value": "Ναι"}
    ]
    assert collect_column_by_path(rejects, "reject_reason") == {
        "/2": "not_an_offer",
        "/3": "fetch_failed",
    }
    assert collect_column_by_path(store.read(LEDGER), "run_id") == {
        **dict.fromkeys(["/1", "/2", "/3"], 1),
        **dict.fromkeys(["/4", "/5", "/6 "], 2),
    }
    assert get_run_counts(store) == {
        1: EXPECTED_RUN_COUNTS[1],
        2: EXPECTED_RUN_COUNTS[2],
    }

    before = read_file_contents(tmp_path)
    ingest(make_crawls_df(spark, SECOND_CRAWL), str(tmp_path), 2)
    assert read_file_contents(tmp_path) == before

    restore_listings(store)
    assert collect_column_by_path(store.read(LISTINGS), "run_id") == {"/1": 1}


def test_new_run_on_same_crawl_finds_only_pending_urls(spark, tmp_path):
    ingest(make_crawls_df(spark, SECOND_CRAWL), str(tmp_path), 1)
    store = ingest(make_crawls_df(spark, SECOND_CRAWL), str(tmp_path), 2)
    assert get_run_counts(store) == {1: (6, 2, 0, 4, 4), 2: (2, 2, 0, 0, 0)}


def test_backfill_skips_already_ingested_days(spark, tmp_path):
    all_crawls = make_crawls_df(
        spark, FIRST_CRAWL, SECOND_CRAWL, THIRD_CRAWL, [make_index_page(4, 1, "/1")]
    )
    ingest_by_day(make_crawls_df(spark, FIRST_CRAWL), str(tmp_path))
    store = ingest_by_day(all_crawls, str(tmp_path))
    assert get_run_counts(store) == {**EXPECTED_RUN_COUNTS, 4: (0, 0, 0, 0, 0)}

    before = read_file_contents(tmp_path)
    ingest_by_day(all_crawls, str(tmp_path))
    assert read_file_contents(tmp_path) == before


def test_run_failing_before_commit_exposes_no_rows_and_can_be_retried(spark, tmp_path):
    def fail_before_commit(table_name: str) -> None:
        if table_name == RUNS.name:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        ingest(
            make_crawls_df(spark, FIRST_CRAWL),
            str(tmp_path),
            1,
            progress=fail_before_commit,
        )
    reopened = Store(spark, str(tmp_path))
    assert all(
        reopened.read(store_table).isEmpty()
        for store_table in (LISTINGS, REJECTS, LEDGER, RUNS)
    )

    store = ingest(make_crawls_df(spark, FIRST_CRAWL), str(tmp_path), 1)
    assert get_run_counts(store) == {1: EXPECTED_RUN_COUNTS[1]}
    assert store.read(LEDGER).count() == 3
    assert len(store.unused_folders()) == len(store.tables()) == 5


@pytest.mark.parametrize("corrupt", ["listings", "ledger"])
def test_unreadable_table_fails_run_and_leaves_store_unchanged(
    spark, tmp_path, corrupt
):
    create_df(spark, schemas.LISTINGS, [{"listing_id": 1}]).write.parquet(
        f"{tmp_path}/listings"
    )
    create_df(spark, schemas.URL_LEDGER, [{"url": "a"}]).write.parquet(
        f"{tmp_path}/ledger"
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / corrupt / "torn.parquet").write_text("not Parquet")
    create_store(
        spark, f"{tmp_path}/store", f"{tmp_path}/listings", f"{tmp_path}/ledger"
    )
    before = read_file_contents(tmp_path)
    with pytest.raises(Py4JJavaError):
        ingest(make_crawls_df(spark, FIRST_CRAWL), f"{tmp_path}/store", 1)
    assert read_file_contents(tmp_path) == before


def test_record_attempts_is_idempotent(spark, tmp_path):
    attempts = create_df(spark, schemas.REJECTED_PAGES, [{"url": "a", "run_id": 1}])
    for _ in range(2):
        store = Store(spark, str(tmp_path))
        record_attempts(store, attempts, [1])
        store.commit()
    assert collect_sorted_column(store.read(LEDGER), "outcome") == ["accepted"]


def collect_store_contents(store):
    tables = (LISTINGS, LEDGER, REJECTS, RUNS)
    return [
        sorted(map(repr, collect_rows(store.read(store_table))))
        for store_table in tables
    ]


@pytest.mark.parametrize("by_day", [False, True])
def test_rerun_after_rollback_matches_original_run(spark, tmp_path, by_day):
    def ingest_second_crawl():
        if by_day:
            return ingest_by_day(
                make_crawls_df(spark, FIRST_CRAWL, SECOND_CRAWL), str(tmp_path)
            )
        return ingest(make_crawls_df(spark, SECOND_CRAWL), str(tmp_path), 2)

    before = collect_store_contents(
        ingest_by_day(make_crawls_df(spark, FIRST_CRAWL), str(tmp_path))
    )
    store = ingest_second_crawl()
    expected = collect_store_contents(store)
    compact(store)
    assert collect_store_contents(store) == expected != before

    backup = read_file_contents(tmp_path / "backup")
    restore_listings(store)
    assert collect_store_contents(Store(spark, str(tmp_path))) == before
    assert read_file_contents(tmp_path / "backup") == backup
    assert collect_store_contents(ingest_second_crawl()) == expected


def test_restore_from_missing_or_unreadable_backup_leaves_store_unchanged(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.add(LISTINGS, create_df(spark, schemas.LISTINGS, [{"listing_id": 1}]))
    store.commit()
    with pytest.raises(FileNotFoundError):
        restore_listings(store)

    back_up_listings(store)
    # Simulate a corrupt Parquet file.
    (next(tmp_path.glob("backup/listings/*")) / "torn.parquet").write_text(
        "not Parquet"
    )
    before = read_file_contents(tmp_path / "manifests")
    with pytest.raises(DamagedBackupError, match="torn.parquet"):
        restore_listings(store)
    assert read_file_contents(tmp_path / "manifests") == before


def test_url_is_matched_to_page_in_at_most_one_run(spark):
    def make_urls_df(*url_runs):
        rows = (
            {"url": url, "run_id": n, "crawl_id": n}
            for url, run_ids in url_runs
            for n in run_ids
        )
        schema = {"url": "string", **dict.fromkeys(["run_id", *LINK_ORDER], "int")}
        return create_df(spark, schema, rows)

    links = make_urls_df(("late", [1, 3, 4]), ("pending", [1, 2]), ("seen", [1]))
    pages = make_urls_df(("late", [2, 3, 3, 4]), ("seen", [1]), ("unlinked", [1]))
    new_links = find_new_links_by_run(links, pages, make_urls_df(("seen", [0]))).select(
        "url", "run_id", "has_page"
    )
    expected = [
        ("late", 1, False),
        ("late", 3, True),
        ("pending", 1, False),
        ("pending", 2, False),
    ]
    assert sorted(map(tuple, new_links.collect())) == expected
