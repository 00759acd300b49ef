"""End-to-end CLI tests, including migration from a legacy installation to a store."""

import json

import pytest

from homesift import schemas
from homesift.cli import main
from homesift.plans import records as record_plans
from homesift.sources.listing_store import LISTINGS, RUNS
from homesift.sources.listings_csv import read_listings_csv
from homesift.sources.snapshots import write_snapshots_json
from homesift.sources.store import Store, Table
from homesift.streaming import crawls, records
from tests.helpers import collect_sorted_column, create_df, collect_rows
from tests.site import BASE_URL, make_ad_page, make_index_page

# Synthetic files for a legacy installation.
INSTALLATION_FILES = {
    "data/data.csv": "code,price\nA,100.0\nA,200.0\nB,300.0\n",
    "job/urls.txt": f"{BASE_URL}/a\n",
    "job/log.txt": "01-12-2022 03:30 : Got 3 new urls.\n01-12-2022 03:31 : Scraped 3 entities.\n",
}


def make_crawl_df(spark, crawl_id, **codes_by_path):
    ad_pages = [
        make_ad_page(crawl_id, f"/{path}", code=code)
        for path, code in codes_by_path.items()
    ]
    index_page = make_index_page(crawl_id, 1, *(f"/{path}" for path in codes_by_path))
    return create_df(spark, schemas.PAGE_SNAPSHOTS, [index_page, *ad_pages])


def test_migrate_then_ingest_stream_and_export(spark, tmp_path):
    for name, text in INSTALLATION_FILES.items():
        path = tmp_path / "old files" / "12" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    write_snapshots_json(
        make_crawl_df(spark, 1, a="X", b="B", c="C"), f"{tmp_path}/json"
    )
    make_crawl_df(spark, 2, c="Y", d="D").write.parquet(f"{tmp_path}/landing/2")
    store_path = f"{tmp_path}/store"

    main(["migrate", f"{tmp_path}/old files", store_path])
    main(
        [
            "discover",
            f"{tmp_path}/json",
            store_path,
            f"{tmp_path}/work",
            "--format",
            "json",
        ]
    )
    main(["ingest", f"{tmp_path}/json", store_path, "--format", "json"])
    main(["stream", f"{tmp_path}/landing", store_path])
    main(["compact", store_path])
    main(["export", store_path, f"{tmp_path}/csv", "--csv"])

    exported = collect_rows(read_listings_csv(spark, f"{tmp_path}/csv"))
    assert {ad["listing_id"]: ad["code"] for ad in exported} == {
        1: "A",
        3: "B",
        4: "C",
        5: "D",
    }
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/work/summary"), "new_urls"
    ) == [2]
    assert collect_sorted_column(
        spark.read.parquet(f"{store_path}/migration/runs"), "pref"
    ) == [12]
    assert collect_sorted_column(Store(spark, store_path).read(RUNS), "run_id") == [
        1,
        2,
    ]

    main(["restore", store_path])
    assert collect_sorted_column(Store(spark, store_path).read(LISTINGS), "code") == [
        "A",
        "B",
        "C",
    ]
    main(["stream", f"{tmp_path}/landing", store_path])
    assert collect_sorted_column(Store(spark, store_path).read(LISTINGS), "code") == [
        "A",
        "B",
        "C",
        "D",
    ]

    main(["verify", store_path])
    for path in tmp_path.glob("store/backup/listings/*/*.parquet"):
        # Simulate a corrupt backup file.
        path.write_text("not Parquet")
    with pytest.raises(SystemExit, match="listings/"):
        main(["verify", store_path])


def test_rules_are_loaded_from_json_file(spark, data_root, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"site": {"base_url": "https://other.example"}}))
    plan_path = f"{data_root}/sf0.001/crawl_plan.parquet"
    main(["requests", plan_path, f"{tmp_path}/requests", "--rules", str(rules_path)])
    urls = collect_sorted_column(spark.read.parquet(f"{tmp_path}/requests"), "url")
    assert {url.split("/")[2] for url in urls} == {"other.example"}


@pytest.mark.usefixtures("spark")
def test_export_raises_on_missing_store(tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["export", f"{tmp_path}/stroe", f"{tmp_path}/csv", "--csv"])


@pytest.mark.usefixtures("spark")
def test_query_runs_by_name(data_root, capsys):
    main(["query", "read_ledger", f"{data_root}/sf0.001"])
    assert "n_lines" in capsys.readouterr().out


def test_compaction_leaves_one_folder_per_streaming_table(spark, tmp_path):
    modules = (crawls, records, record_plans)
    tables = [
        obj
        for module in modules
        for obj in vars(module).values()
        if isinstance(obj, Table)
    ]
    store = Store(spark, str(tmp_path))
    for table in tables * 2:
        store.add(table, create_df(spark, table.schema, [{}]))
    store.commit()

    main(["compact", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    assert {"url_queue", "tracked_prices", "quarantine"} <= {
        table.name for table in tables
    }
    for table in tables:
        assert len(store.folders(table)) == 1
        assert len(collect_rows(store.read(table))) == (1 if table.key else 2)
