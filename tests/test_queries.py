"""Tests that deterministic queries match reference results on typical, edge-case and empty data."""

from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import pytest

from homesift.queries.catalog import all_queries
from homesift.queries.statements import load_statement, list_statement_names
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    Row,
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
    override_spark_conf,
)
from tests.plain.crawls import ReferenceCrawls
from tests.plain.legacy import ReferenceLegacy

QUERIES = all_queries()
REFERENCE_CLASS_BY_QUERY = {
    name: cls
    for cls in (ReferenceCrawls, ReferenceLegacy)
    for name in QUERIES
    if hasattr(cls, name)
}
EXACT_MATCH_QUERIES = [
    name
    for name in QUERIES
    if name in REFERENCE_CLASS_BY_QUERY or name in list_statement_names()
]


@cache
def build_reference(plain: type, folder: str):
    return plain(folder)


def get_documented_columns(name: str) -> list[tuple[str, str]]:
    text = (files("homesift.queries") / "README.md").read_text(encoding="utf-8")
    _description, columns, *_ = text.partition(f"### {name}\n\n")[2].split("\n\n")
    return [tuple(column.split()) for column in columns.split(",")]


def compute_expected_rows(name: str, folder: str) -> list[Row]:
    if name in REFERENCE_CLASS_BY_QUERY:
        return getattr(build_reference(REFERENCE_CLASS_BY_QUERY[name], folder), name)()
    return run_duckdb_sql(load_statement(name), folder)


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def folder(request, spark, data_root, tmp_path_factory) -> Iterator[str]:
    """Yield the input directory. The edge-case variant also forces the large-scale code paths."""
    if request.param == "ordinary":
        yield f"{data_root}/sf0.01"
        return
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        yield str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    write_empty_tables(path)
    return str(path)


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_query_matches_reference(spark, folder, name):
    expected = compute_expected_rows(name, folder)
    assert expected, "the tables must give the query something to find"
    assert_same_rows(collect_rows(QUERIES[name](spark, folder)), expected)


def test_url_queue_contains_each_new_url_once_with_source_crawl(spark, folder):
    seen_urls = {row["url"] for row in compute_expected_rows("read_ledger", folder)}
    links = {
        (row["url"], row["crawl_id"])
        for row in compute_expected_rows("extract_links", folder)
    }
    queued_rows = collect_rows(QUERIES["stream_new_urls"](spark, folder))
    assert sorted(row["url"] for row in queued_rows) == sorted(
        {url for url, _ in links} - seen_urls
    )
    assert {(row["url"], row["crawl_id"]) for row in queued_rows} <= links


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_documented_schema_and_handles_empty_tables(
    spark, empty_folder, name
):
    actual_df = QUERIES[name](spark, empty_folder)
    assert actual_df.dtypes == get_documented_columns(name)
    assert_same_rows(
        collect_rows(actual_df),
        (
            compute_expected_rows(name, empty_folder)
            if name in EXACT_MATCH_QUERIES
            else []
        ),
    )
