"""Read and write listings as CSV, for spreadsheets and dataframe libraries."""

import re
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from homesift.functions import csv_text
from homesift.functions.sql import (
    collection_literal,
    quote,
    quote_all,
    with_columns,
    with_columns_evaluated_once,
)
from homesift.functions.text import parse_json
from homesift.schemas import LISTINGS, Schema, to_ddl
from homesift.sources.files import HadoopFileSystem
from homesift.sources.split_csv import read_records
from homesift.sources.tables import conform_to_schema

# RFC 4180, overriding every Spark default that would alter a value.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Splitting a file with multiline values requires a shuffle, so exports write small files.
_RECORDS_PER_FILE = 250_000
_MAX_UNSPLIT_FILE_BYTES = 512 * 1024 * 1024
# Wide files (one column per label) are read whole, so wider records mean fewer records per file.
_WIDE_FILE_BYTES = 16 * 1024 * 1024
_VALUE_BYTES_PER_RECORD = 256
# Matches the entries Spark creates in the folder of a complete or partial export.
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


def write_listings_csv(
    listings: DataFrame, path: str, schema: Schema = LISTINGS
) -> None:
    """Write a CSV folder, overwriting any previous export. Nested columns are serialized as JSON.

    Raises ``FileExistsError`` if the path contains anything other than a previous export.
    """
    existing_names = HadoopFileSystem(listings.sparkSession, path).names_in(
        path, with_hidden=True
    )
    if not all(map(_EXPORT_FILE_PATTERN.fullmatch, existing_names)):
        raise FileExistsError(f"{path} holds something other than an earlier export.")
    json_exprs = {
        name: f"to_json({name})" for name in schema if _is_nested(schema[name])
    }
    flat_df = with_columns(conform_to_schema(listings, schema), **json_exprs)
    writer = flat_df.write.options(
        **_CSV_OPTIONS, header=True, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.mode("overwrite").csv(path)


def read_listings_csv(
    spark: SparkSession,
    path: str,
    schema: Schema = LISTINGS,
    in_splits: bool | None = None,
) -> DataFrame:
    """Read an export with an explicit schema, matching columns by header name.

    The job fails on a type mismatch, or if a file's header differs from the first file's.
    With ``in_splits``, each file is read by multiple tasks and yields the same rows. This is the
    default if any file is too large for one task.
    """
    header = _read_header(spark, path)
    nested_columns = {name for name in header if _is_nested(schema.get(name, ""))}
    flat_schema = {
        name: "string" if name in nested_columns else schema.get(name, "string")
        for name in header
    }
    if in_splits is None:
        in_splits = (
            HadoopFileSystem(spark, path).largest_size(path) > _MAX_UNSPLIT_FILE_BYTES
        )
    if in_splits:
        df = _parse_records(read_records(spark, path), flat_schema)
    else:
        reader = spark.read.options(
            **_CSV_OPTIONS, header=True, enforceSchema=False, mode="FAILFAST"
        )
        df = reader.schema(to_ddl(flat_schema)).csv(path)
    parse_exprs = {
        name: parse_json(name, schema[name], mode="FAILFAST") for name in nested_columns
    }
    return conform_to_schema(with_columns(df, **parse_exprs), schema)


def write_label_columns_csv(listings: DataFrame, path: str) -> None:
    """Write a new CSV folder with ``listing_id`` and one column per label in ``extra_attrs``.

    Records are built as strings, so there are no limits on the number or names of labels.
    """
    labels_df = listings.selectExpr("explode(extra_attrs.label) AS label")
    labels_df = labels_df.filter("label NOT IN ('', 'listing_id')").distinct()
    # Safe to collect: the labels must fit in a single header line in each file anyway.
    labels = sorted(row.label for row in labels_df.collect())
    labels_literal = collection_literal(labels, "array<string>")
    header = quote(",".join(["listing_id", *map(_quote_csv_field, labels)]))

    def last_value_expr(label: str) -> str:
        position = f"int(array_position(reverse(extra_attrs.label), {label}))"
        return f"nullif(element_at(extra_attrs.value, -{position}), '')"

    cells_expr = f"""sort_array(transform(
        array_except(array_compact(extra_attrs.label), array('', 'listing_id')),
        label -> named_struct('place', int(array_position({labels_literal}, label)),
                              'text', {csv_text.quote_value(last_value_expr("label"))})))"""
    commas_expr = "repeat(',', cell.place - coalesce(get(cells, n - 1).place, 0))"
    record_expr = f"""concat_ws('', string(listing_id),
        transform(cells, (cell, n) -> concat_ws('', {commas_expr}, cell.text)),
        repeat(',', {len(labels)} - coalesce(array_max(cells.place), 0)))"""
    # The first task writes a file even if its partition is empty, so give it a header-only row.
    placeholder_df = listings.sparkSession.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS record"
    )
    records = placeholder_df.union(
        with_columns_evaluated_once(listings, cells=cells_expr).selectExpr(record_expr)
    )
    records_per_file = max(
        1, _WIDE_FILE_BYTES // (len(labels) + _VALUE_BYTES_PER_RECORD)
    )
    # The low 33 bits are the row index within a task, which rolls files every ``records_per_file``.
    is_file_start = f"monotonically_increasing_id() % {2**33} % {records_per_file} = 0"
    lines = records.selectExpr(
        rf"concat_ws('\n', if({is_file_start}, {header}, NULL), record)"
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(path)


def read_label_columns_csv(spark: SparkSession, path: str) -> DataFrame:
    """Unpivot a wide export's non-empty cells to ``listing_id``, ``label`` and ``label_value``."""
    files = spark.read.text(path, wholetext=True)
    files = with_columns_evaluated_once(files, records=csv_text.split_records("value"))
    header = files.selectExpr(csv_text.values("records[0]")).first()[0]
    records = files.selectExpr("posexplode(records) AS (record_no, record)").filter(
        "record_no > 0"
    )
    cells_expr = """filter(transform(texts, (text, place) -> struct(place, text)),
                      cell -> cell.place > 0 AND cell.text != '')"""
    return (
        with_columns_evaluated_once(records, texts=csv_text.values("record"))
        .selectExpr("bigint(texts[0]) AS listing_id", f"{cells_expr} AS cells")
        .selectExpr("listing_id", "inline_outer(cells)")
        .filter("text IS NOT NULL")
        .selectExpr(
            "listing_id",
            f"{collection_literal(header, 'array<string>')}[place] AS label",
            "text AS label_value",
        )
    )


def _parse_records(records: DataFrame, schema: Schema) -> DataFrame:
    is_data_row = f"""CASE
        WHEN record IS NULL THEN raise_error('A quote is never closed in ' || file_path)
        WHEN row_no > 0 THEN true
        WHEN {csv_text.values("record")} = array({quote_all(schema)}) THEN false
        ELSE raise_error('Another header than the first in ' || file_path) END"""
    options = {name: _CSV_OPTIONS[name] for name in _CSV_OPTIONS if name != "lineSep"}
    options = quote_all(chain(*options.items(), ["mode", "FAILFAST"]))
    parse_expr = f"from_csv(record, {quote(to_ddl(schema))}, map({options}))"
    return records.filter(is_data_row).selectExpr(f"inline_outer(array({parse_expr}))")


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return list(spark.read.options(**_CSV_OPTIONS).csv(path).first())


def _is_nested(data_type: str) -> bool:
    return "<" in data_type
