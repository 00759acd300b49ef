"""Tests for snapshot, ledger and CSV file I/O. All corrupt content is synthetic."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from homesift import schemas
from homesift.functions import csv_text
from homesift.operators.ledger import get_seen_urls
from homesift.plans.migration import import_logs, import_legacy_tables
from homesift.sources import listings_csv
from homesift.sources.ledger_files import read_ledger, write_ledger_text
from homesift.sources.snapshots import read_snapshots
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    evaluate_expr,
    create_df,
    collect_rows,
)

FETCH_JSON_FIELDS = '"crawl_id": 1, "fetched_at": "2025-01-02T03:04:05.000006"'


def read_csv_records(folder: Path) -> list[list[list[str]]]:
    def read_part_file(path: Path) -> list[list[str]]:
        with path.open(encoding="utf-8", newline="") as file:
            return list(csv.reader(file, strict=True))

    return [read_part_file(path) for path in sorted(folder.glob("part-*"))]


def test_malformed_snapshots_are_quarantined_or_fail_job(spark, tmp_path):
    malformed_records = [
        '{"url": "torn',
        f'{{{FETCH_JSON_FIELDS}, "url": "b", "status": "ok"}}',
        '{"url":"c"}',
    ]
    path = tmp_path / "snapshots.json"
    path.write_text(
        "\n".join(
            [f'{{{FETCH_JSON_FIELDS}, "url": "a", "status": 200}}', *malformed_records]
        )
    )

    snapshots_df = read_snapshots(spark, str(path), "json", f"{tmp_path}/quarantine")
    assert collect_sorted_column(snapshots_df, "url") == ["a"]
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/quarantine"), "record"
    ) == sorted(malformed_records)
    with pytest.raises(PySparkException, match="Unreadable snapshot"):
        read_snapshots(spark, str(path), "json").collect()


def test_text_ledger_urls_are_trimmed_and_deduplicated(spark, tmp_path):
    (tmp_path / "urls.txt").write_text(" a\r\n\n\xa0a\t\nA\nb/", encoding="utf-8")
    seen_df = get_seen_urls(read_ledger(spark, str(tmp_path), "text"))
    assert dict(map(tuple, seen_df.collect())) == {"a": 2, "A": 1, "b/": 1}


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_missing_or_empty_ledger_returns_no_urls(spark, tmp_path, file_format):
    (tmp_path / "folder").mkdir()
    (tmp_path / "file").touch()
    for name in ("missing", "folder", "file"):
        assert get_seen_urls(
            read_ledger(spark, f"{tmp_path}/{name}", file_format)
        ).isEmpty()


def test_read_ledger_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("not Parquet")
    with pytest.raises(Py4JJavaError):
        read_ledger(spark, str(tmp_path)).collect()


def test_read_ledger_raises_on_schema_mismatch(spark, data_root):
    with pytest.raises(ValueError, match="lacks the columns run_id, url"):
        read_ledger(spark, f"{data_root}/sf0.001/crawl_plan.parquet")


def test_url_with_line_break_or_bom_is_quarantined_or_fails_export(spark, tmp_path):
    unwritable_urls = ["a\nb", "c\rd", "\ufeffe"]
    seen_df = create_df(
        spark,
        schemas.URL_LEDGER,
        [{"url": url} for url in [*unwritable_urls, "f\u2028g"]],
    )
    write_ledger_text(seen_df, f"{tmp_path}/lines", unwritable=f"{tmp_path}/aside")
    assert collect_sorted_column(
        read_ledger(spark, f"{tmp_path}/lines", "text"), "url"
    ) == ["f\u2028g"]
    assert (
        collect_sorted_column(spark.read.parquet(f"{tmp_path}/aside"), "url")
        == unwritable_urls
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="does not fit on one line"
    ):
        write_ledger_text(seen_df, f"{tmp_path}/strict")


def test_export_overwrites_previous_export_with_standard_csv(spark, tmp_path):
    names = ['a "b", c', "line\r\nbreak", "lone\rreturn", " \\ ", "None"]
    ads = [
        {
            "listing_id": n,
            "code": "007",
            "name": name,
            "coordinates": {"lat": 0.1 + 0.2, "lon": None},
            "extra_attrs": [{"label": name, "value": ""}],
        }
        for n, name in enumerate(names)
    ]
    listings_df = create_df(spark, schemas.LISTINGS, ads)
    for _ in range(2):
        listings_csv.write_listings_csv(listings_df, str(tmp_path))

    files = read_csv_records(tmp_path)
    assert [
        row[header.index("name")] for header, *rows in files for row in rows
    ] == names
    reloaded_df = listings_csv.read_listings_csv(spark, str(tmp_path))
    assert_same_rows(collect_rows(reloaded_df), collect_rows(listings_df))


@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("not ours")
    with pytest.raises(FileExistsError):
        listings_csv.write_listings_csv(
            create_df(spark, schemas.LISTINGS, []), str(tmp_path)
        )
    assert (tmp_path / name).exists()


def test_large_nested_value_round_trips_through_csv(spark, tmp_path):
    attrs_expr = "array(named_struct('label', 'a', 'value', repeat('b', 21000000))) AS extra_attrs"
    listings_csv.write_listings_csv(
        spark.range(0, 1, 1, 1).selectExpr(attrs_expr), str(tmp_path)
    )
    reloaded_df = listings_csv.read_listings_csv(spark, str(tmp_path))
    assert (
        reloaded_df.selectExpr("length(extra_attrs[0].value)").first()[0] == 21_000_000
    )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "edited.csv").write_text("price,remark,listing_id\n1.5,x,7\n")
    [row] = collect_rows(listings_csv.read_listings_csv(spark, str(tmp_path)))
    assert (row["listing_id"], row["price"], row["code"]) == (7, 1.5, None)


def test_label_files_share_one_header_and_keep_rows_without_labels(spark, tmp_path):
    pairs = [{"label": "τ.μ.:", "value": "1"}, {"label": "Τ.Μ.:", "value": "2"}]
    ads = [
        {"listing_id": n, "extra_attrs": attrs}
        for n, attrs in enumerate([None, pairs[:1], pairs])
    ]
    listings_csv.write_label_columns_csv(
        create_df(spark, schemas.LISTINGS, ads), f"{tmp_path}/wide"
    )
    files = read_csv_records(tmp_path / "wide")
    assert {tuple(header) for header, *_ in files} == {("listing_id", "Τ.Μ.:", "τ.μ.:")}
    rows = [row for _, *rows in files for row in rows]
    assert rows == [["0", "", ""], ["1", "", "1"], ["2", "2", "1"]]


def test_twenty_thousand_labels_round_trip_across_multiple_files(spark, tmp_path):
    cells = {(n % 1000, f'label "{n}",\r\n'): f' {n},"\r' for n in range(20_000)}
    attrs_by_listing = {listing_id: [] for listing_id in range(1000)}
    for (listing_id, label), value in cells.items():
        attrs_by_listing[listing_id].append({"label": label, "value": value})
    listings = [
        {"listing_id": listing_id, "extra_attrs": attrs}
        for listing_id, attrs in attrs_by_listing.items()
    ]
    listings = create_df(spark, schemas.LISTINGS, listings)
    listings_csv.write_label_columns_csv(listings, f"{tmp_path}/wide")

    files = read_csv_records(tmp_path / "wide")
    assert len(files) > 1 and len({tuple(header) for header, *_ in files}) == 1
    assert {len(record) for file in files for record in file} == {20_001}
    reloaded_rows = listings_csv.read_label_columns_csv(
        spark, f"{tmp_path}/wide"
    ).collect()
    assert {
        (row.listing_id, row.label): row.label_value for row in reloaded_rows
    } == cells


def test_csv_text_is_split_into_records_and_values(spark):
    cases = {
        'a,"b,""c""\n\n",\r\n\r\n,': [["a", 'b,"c"\n\n', ""], ["", ""]],
        'a"b,"c"d,e\rf': [['a"b', "cd", "e\rf"]],
        '""\n \n': [[""], [" "]],
        "\n": [],
    }
    split_expr = f"transform({csv_text.split_records('text')}, record -> {csv_text.values('record')})"
    assert evaluate_expr(spark, split_expr, cases) == list(cases.values())


def test_legacy_import_reports_corrupt_table_and_falls_back_to_backup(spark, tmp_path):
    file_contents = {
        "data.csv": 'code\n"torn',
        "data_backup.csv": "Κήπος:,code\nΝαι,007\n",
    }
    files = [
        {"file_id": file_id, "pref": 1, "file_name": name, "csv_text": text}
        for file_id, (name, text) in enumerate(file_contents.items())
    ]
    [ad] = collect_rows(
        import_legacy_tables(
            create_df(spark, schemas.LEGACY_FILES, files), str(tmp_path)
        )
    )
    assert (ad["run_id"], ad["code"]) == (0, "007")
    assert ad["extra_attrs"] == [{"label": "Κήπος:", "value": "Ναι"}]
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/file_report"), "state"
    ) == ["corrupt", "ok"]


def test_malformed_log_lines_are_quarantined_and_skipped(spark, tmp_path):
    log_texts = [
        "01-12-2022 03:30 : Got 5 new urls.",
        None,
        "31-11-2022 03:35 : Scraped 9 entities.",
        "01-12-2022 03:40 : Scraped 4 entities.\r",
    ]
    lines = [
        {"line_id": n, "pref": 1, "log_text": text} for n, text in enumerate(log_texts)
    ]
    [run] = collect_rows(
        import_logs(create_df(spark, schemas.LOG_LINES, lines), str(tmp_path))
    )
    assert (run["new_urls"], run["finished"], run["accepted"]) == (5, True, 4)
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_id"
    ) == [1, 2]
