"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homesift.operators.skew import BROADCAST_BYTES, ROWS_PER_TASK
from homesift.schemas import Schema, to_ddl

Row = dict[str, Any]

# Disable broadcast joins and partition coalescing, and treat keys with a few dozen rows as hot.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES: "-1",
    ROWS_PER_TASK: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(schema: Schema, rows: Iterable[Row]) -> pa.Table:
    """Create an Arrow table, filling missing columns with nulls. Requires an active session."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def create_df(spark: SparkSession, schema: Schema, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame coalesced to one partition so the optimizer cannot evaluate it locally."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), to_ddl(schema)
    ).coalesce(1)


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list[Any]:
    return sorted(
        (row[column] for row in collect_rows(df.select(column))), key=_sort_key
    )


def evaluate_expr(
    spark: SparkSession, expression: str, texts: Iterable[str | None]
) -> list[Any]:
    """Evaluate a SQL expression over the ``text`` column for each input string."""
    df = create_df(spark, {"text": "string"}, ({"text": text} for text in texts))
    return [
        row["value"] for row in collect_rows(df.selectExpr(f"{expression} AS value"))
    ]


def read_parquet_rows(folder: str, table: str) -> list[Row]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_duckdb_sql(sql: str, folder: str, **tables: pa.Table) -> list[Row]:
    """Query a folder's Parquet tables with DuckDB; ``tables`` override those with the same name."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem not in tables:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[Row], expected: list[Row]) -> None:
    """Assert that columns and rows match in any order, with a tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name for row in expected for name in row if isinstance(row[name], float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_rows(rows: list[Row]) -> list[Row]:
        return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list | dict):
        return (1, repr(value))
    return (0, 0) if value is None else (1, value)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
