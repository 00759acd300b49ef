"""Tests that parallel CSV reads match single-task reads. All input files are synthetic."""

import csv
from random import Random

import pytest
from pyspark.errors import PySparkException

from homesift.functions import csv_text
from homesift.plans.migration import import_legacy_tables
from homesift.sources.installations import read_table_records
from homesift.sources.listings_csv import read_listings_csv
from homesift.sources.split_csv import read_records
from homesift.sources.tables import InputTables
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    evaluate_expr,
    collect_rows,
    override_spark_conf,
)


def override_split_size(spark, n_bytes: int):
    settings = {
        "maxPartitionBytes": n_bytes,
        "openCostInBytes": 1,
        "maxPartitionNum": 12,
    }
    return override_spark_conf(
        spark, {f"spark.sql.files.{key}": str(settings[key]) for key in settings}
    )


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize("split_bytes", [3, 50])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = Random(split_bytes)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\rα", "a"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(80))) for _ in range(60)]
    for file_index, text in enumerate(texts):
        (tmp_path / str(file_index)).write_bytes(text.encode())
    with override_split_size(spark, split_bytes):
        rows = collect_rows(read_records(spark, str(tmp_path)).sort("row_no"))

    records_by_file = [[] for _ in texts]
    for row in rows:
        records = records_by_file[int(row["file_path"].rpartition("/")[2])]
        assert row["row_no"] == len(records)
        records.append(row["record"])
    null_if_truncated = f"it -> if({csv_text.has_unclosed_quote('it')}, NULL, it)"
    assert records_by_file == evaluate_expr(
        spark,
        f"transform({csv_text.split_records('text')}, {null_if_truncated})",
        texts,
    )
    assert any(None in records for records in records_by_file)


def test_parallel_read_handles_quoted_values_resembling_records(spark, tmp_path):
    rng = Random(1)
    names = ["plain", '7,"x"\n8,y\n', "\n" * 40, '"', "a\r\nb", "1,z\n" * 3000]
    rows = [(n, rng.choices(names, [50, 50, 5, 9, 9, 1])[0]) for n in range(5000)]
    with (tmp_path / "data.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("listing_id", "name"), *rows])
    with override_split_size(spark, 5000):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        listings_df = read_listings_csv(spark, str(tmp_path), in_splits=True)
    assert sorted(listings_df.select("listing_id", "name").collect()) == rows


@pytest.mark.parametrize(
    "second", ['listing_id,name\n2,"torn\n', "name,listing_id\nb,2\n"]
)
def test_read_fails_on_truncated_file_or_header_mismatch(spark, tmp_path, second):
    (tmp_path / "a.csv").write_text("listing_id,name\n" + "1,a\n" * 20)
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises(PySparkException, match="never closed|Another header"):
        read_listings_csv(spark, str(tmp_path), in_splits=True).collect()


def test_legacy_import_from_splits_matches_whole_file_import(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    files_df = InputTables(spark, str(tmp_path)).legacy_files()
    for file in collect_rows(files_df.filter("csv_text IS NOT NULL")):
        path = tmp_path / "old" / str(file["pref"]) / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["csv_text"].encode())
    with override_split_size(spark, 200):
        records_df = read_table_records(spark, f"{tmp_path}/old")

    def import_and_collect(source_df, name: str) -> list[list[dict]]:
        listings_df = import_legacy_tables(source_df, f"{tmp_path}/{name}")
        report_df = spark.read.parquet(f"{tmp_path}/{name}/file_report").filter(
            "state != 'missing'"
        )
        return [collect_rows(df.drop("file_id")) for df in (listings_df, report_df)]

    for actual, expected in zip(
        import_and_collect(records_df, "split"), import_and_collect(files_df, "whole")
    ):
        assert expected
        assert_same_rows(actual, expected)
