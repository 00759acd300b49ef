"""Document key and passthrough column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.operators.positions import fetch_by_position, have_distinct_positions
from homesift.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    JoinType,
    salted_join,
    get_setting,
)

TEXT_BYTES = "CAST(coalesce(text, '') AS binary)"

# Never null, and distinguishes different texts that share an id. Null ids sort last.
DOCUMENT_KEY = (
    "named_struct('no_id', doc_id IS NULL, 'id', doc_id, 'text_hash', xxhash64(text))"
)


def alias_passthrough_columns(df: DataFrame, *used_cols: str) -> DataFrame:
    """Rename all columns except ``used_cols`` to avoid collisions with intermediate columns."""
    names = [
        name if name in used_cols else _passthrough_name(i)
        for i, name in enumerate(df.columns)
    ]
    # Even a no-op alias can prevent Spark from reusing a shuffle.
    return df if names == df.columns else df.toDF(*names)


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, /, **result_exprs: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` and add ``result_exprs``, evaluated against ``df``.

    The columns of ``original_df`` are restored; a result replaces any column of the same name.
    """
    names = original_df.columns
    available_cols = set(df.columns)
    sources = [
        _passthrough_name(i) if _passthrough_name(i) in available_cols else name
        for i, name in enumerate(names)
    ]
    columns = []
    for name, source in zip(names, sources):
        if name.lower() in result_exprs:
            name, source = name.lower(), result_exprs.pop(name.lower())
        columns.append(F.expr(source).alias(name))
    return df.select(
        *columns, *(F.expr(expr).alias(name) for name, expr in result_exprs.items())
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and alias all columns but ``doc_id`` and ``text`` as passthrough columns."""
    return alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "doc_key", F.expr(DOCUMENT_KEY)
    )


def split_skewed_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those safe to shuffle by ``doc_id`` and those whose id is a hot key.

    A hot id has too many rows for one task and is typically null or a placeholder. Detecting it
    reads only the ``doc_id`` column.
    """
    max_rows_per_id = df.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    if max_rows_per_id <= get_setting(df, ROWS_PER_TASK):
        return df, df.filter("false")
    annotated_df = HotKeys(df, ["doc_id"]).with_task_counts(df)
    regular_df, skewed_df = (
        annotated_df.filter(condition) for condition in ("_n_tasks = 1", "_n_tasks > 1")
    )
    return regular_df.drop("_n_tasks"), skewed_df.drop("_n_tasks")


def join_on_doc_key(
    df: DataFrame, lookup_df: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join ``with_doc_key`` output to a table with one row per ``doc_key``, salting hot ids."""
    regular_df, skewed_df = split_skewed_ids(df)
    salted_df = salted_join(skewed_df, lookup_df, ["doc_key"], how)
    return regular_df.join(lookup_df, "doc_key", how).unionByName(salted_df)


def filter_with_late_materialization(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows kept by ``filter_fn``, selecting them at scan time for Parquet input.

    In that case only the columns that ``filter_fn`` reads are shuffled, so the text is not.
    """
    return (
        fetch_by_position(df, filter_fn)
        if have_distinct_positions(df)
        else filter_fn(df)
    )


def _passthrough_name(position: int) -> str:
    return f"_carried_{position}"
