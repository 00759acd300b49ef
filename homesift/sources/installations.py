"""Readers for legacy single-machine installations, laid out as ``<root>/<region number>/...``.

Tables and seen-URL lists are read in splits, so they may be of any size. Each log has only two
lines per run and is read as a single value.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.text import extract_or_null
from homesift.operators.skew import saved
from homesift.sources.files import HadoopFileSystem
from homesift.sources.split_csv import read_records


def read_table_records(spark: SparkSession, root: str) -> DataFrame:
    """Read each CSV ``record`` with its ``row_no``, ``pref``, ``file_id`` and ``file_name``."""
    records = read_records(
        spark, root, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    file_exprs = (
        "xxhash64(file_path) AS file_id",
        "substring_index(file_path, '/', -1) AS file_name",
    )
    return saved(
        records.selectExpr(
            *file_exprs, _region_expr(spark, root, "file_path"), "row_no", "record"
        )
    )


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``log.txt`` files into the ``log_lines`` schema, numbering lines per file."""
    lines_expr = r"posexplode(split(btrim(value, '\n'), '\n')) AS (line_id, log_text)"
    logs = spark.read.text(
        root, wholetext=True, pathGlobFilter="log.txt", recursiveFileLookup=True
    )
    logs = logs.selectExpr(_region_expr(spark, root, "_metadata.file_path"), lines_expr)
    return logs.selectExpr("bigint(line_id) AS line_id", "pref", "log_text")


def read_seen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``urls.txt`` files into the ``url_ledger`` schema."""
    lines = spark.read.text(root, pathGlobFilter="urls.txt", recursiveFileLookup=True)
    return lines.selectExpr("value AS url", "string(NULL) AS outcome", "0L AS run_id")


def _region_expr(spark: SparkSession, root: str, path_column: str) -> str:
    depth = len(re.split("/+", HadoopFileSystem(spark, root).qualified(root)))
    folder_expr = extract_or_null(path_column, f"^(?:[^/]+/+){{{depth}}}([^/]+)/")
    return f"bigint({folder_expr}) AS pref"
