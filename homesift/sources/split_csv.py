"""Read multiline CSV files in parallel, with multiple tasks per file.

Spark reads a multiline CSV file in a single task, because a split can't tell whether it starts
inside a quoted value. This module reads each split as plain text and numbers its records for both
initial quote states. A prefix scan over one row per split then resolves each split's actual state
and record offset.
"""

from pyspark.sql import DataFrame, SparkSession

from homesift.functions import csv_text
from homesift.functions.sql import exprs, with_columns, with_columns_evaluated_once
from homesift.operators.skew import lookup_join, saved

_SPLIT_KEY = ["file_path", "split_start"]
_LINE_WINDOW = "OVER (PARTITION BY file_path, split_start ORDER BY line_id)"
_SPLIT_WINDOW = "OVER (PARTITION BY file_path ORDER BY split_start)"
_IS_NON_EMPTY_LINE = r"line NOT IN ('', '\r')"
# A split starts either outside or inside a quoted value.
_INITIAL_QUOTE_STATES = {"out": "false", "in": "true"}


def read_records(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Return each CSV ``record`` with its ``file_path`` and zero-based ``row_no`` in that file.

    Records are split by the same rules as in ``csv_text``. A record with an unclosed quote is null,
    so a truncated file can't produce an arbitrarily long record. ``options`` are passed to the text
    reader.
    """
    lines = saved(_read_lines_with_quote_states(spark, path, **options))
    lines = lookup_join(lines, _resolve_split_states(lines), _SPLIT_KEY).selectExpr(
        *(*_SPLIT_KEY, "line_id", "line", "torn_row_no"),
        "if(split_inside, starts_inside_in, starts_inside_out) AS starts_inside",
        "if(split_inside, ends_inside_in, ends_inside_out) AS ends_inside",
        "n_before + if(split_inside, n_started_in, n_started_out) - 1 AS row_no",
    )
    single_line_records = lines.filter(
        f"NOT starts_inside AND NOT ends_inside AND {_IS_NON_EMPTY_LINE}"
    )
    fragments = lines.filter(
        "if(starts_inside, NOT row_no <=> torn_row_no, ends_inside)"
    )
    concat_expr = r"array_join(sort_array(collect_list(struct(split_start, line_id, line))).line, '\n')"
    multiline_records = fragments.groupBy("file_path", "row_no").agg(
        *exprs(f"if(every(ends_inside), NULL, {concat_expr}) AS line")
    )
    record_expr = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    records = single_line_records.select(*multiline_records.columns).union(
        multiline_records
    )
    return records.selectExpr("file_path", "row_no", record_expr)


def _read_lines_with_quote_states(
    spark: SparkSession, path: str, **options: str | bool
) -> DataFrame:
    """Read lines with their start and end quote states and running record counts per split."""
    lines = spark.read.options(**options).text(path, lineSep="\n")
    lines = lines.selectExpr(
        *("_metadata.file_path", "_metadata.file_block_start AS split_start"),
        *("monotonically_increasing_id() AS line_id", "value AS line"),
    )
    has_quote = """contains(line, '"')"""
    quote_prefixed_line = """concat('"', line)"""
    lines = with_columns_evaluated_once(
        lines,
        from_out=f"{has_quote} AND {csv_text.has_unclosed_quote('line')}",
        from_in=f"NOT {has_quote} OR {csv_text.has_unclosed_quote(quote_prefixed_line)}",
    )
    lines = _propagate_quote_states(lines, _LINE_WINDOW)
    record_counts = {
        f"n_started_{state}": f"count_if(NOT starts_inside_{state} AND {_IS_NON_EMPTY_LINE}) {_LINE_WINDOW}"
        for state in _INITIAL_QUOTE_STATES
    }
    return with_columns(
        lines, **record_counts, is_last=f"lead(line_id) {_LINE_WINDOW} IS NULL"
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state and record offset.

    If the file ends in an unclosed quote, ``torn_row_no`` is the truncated record's row number.
    """
    splits = lines.filter("is_last").selectExpr(
        *(*_SPLIT_KEY, "n_started_out", "n_started_in"),
        *("ends_inside_out AS from_out", "ends_inside_in AS from_in"),
    )
    n_started = "if(starts_inside_out, n_started_in, n_started_out)"
    file_window = "OVER (PARTITION BY file_path)"
    is_truncated = f"max_by(ends_inside_out, split_start) {file_window}"
    return _propagate_quote_states(splits, _SPLIT_WINDOW).selectExpr(
        *(*_SPLIT_KEY, "starts_inside_out AS split_inside"),
        f"sum({n_started}) {_SPLIT_WINDOW} - {n_started} AS n_before",
        f"if({is_truncated}, sum({n_started}) {file_window} - 1, NULL) AS torn_row_no",
    )


def _propagate_quote_states(segments: DataFrame, window: str) -> DataFrame:
    """Add the start and end quote states of each segment (line or split), for both initial states.

    ``from_out`` and ``from_in`` indicate whether a segment ends inside a quoted value when it starts
    outside or inside one. A segment therefore preserves, toggles or resets the state, and only the
    parity of the toggles since the last reset matters.
    """
    parity = f"count_if(from_out AND NOT from_in) {window} % 2 = 1"
    anchor = f"last(if(from_out = from_in, from_out != parity, NULL), true) {window}"
    end_states = {
        f"ends_inside_{state}": f"coalesce(anchor, {_INITIAL_QUOTE_STATES[state]}) != parity"
        for state in _INITIAL_QUOTE_STATES
    }
    start_states = {
        f"starts_inside_{state}": f"lag(ends_inside_{state}, 1, {in_quotes}) {window}"
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    for columns in ({"parity": parity}, {"anchor": anchor}, end_states, start_states):
        segments = with_columns(segments, **columns)
    return segments.drop("from_out", "from_in", "parity", "anchor")
