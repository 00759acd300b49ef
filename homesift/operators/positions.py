"""Late materialization: select rows using narrow columns, then fetch the full rows by position.

A row's position is its Parquet file and its row index in that file. Selected rows take one bit
each, so even the bitmaps of a very large selection can be broadcast to filter the scan directly.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from homesift.functions.sql import exprs, with_columns
from homesift.operators.skew import (
    BROADCAST_BYTES,
    saved,
    checkpoint_with_aggregates,
    get_setting,
)

# The number of rows covered by one Spark bitmap, and its size including the join keys.
_ROWS_PER_BITMAP = 32_768
_BITMAP_BYTES = _ROWS_PER_BITMAP // 8 + 64
POSITION_EXPRS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_stretch": f"_metadata.row_index DIV {_ROWS_PER_BITMAP}",
    "_bit": f"int(_metadata.row_index % {_ROWS_PER_BITMAP})",
}
_IS_BIT_SET = "getbit(int(conv(hex(substr(_bitmap, int(_bit DIV 8) + 1, 1)), 16, 10)), _bit % 8) = 1"
# Logical plan nodes that emit at most one row per input row.
_ROW_WISE_PLAN_NODES = {"Project", "Filter", "SubqueryAlias", "View"}


def can_fetch_by_position(rows: DataFrame) -> bool:
    """Return whether Parquet row indexes are available and a bitmap fits the broadcast limit."""
    metadata_output = rows._jdf.queryExecution().analyzed().metadataOutput()
    columns = (metadata_output.apply(i) for i in range(metadata_output.size()))
    # Spark renames the hidden metadata column if the files have a column with the same name.
    names = [
        col.name() for col in columns if "row_index:" in col.dataType().catalogString()
    ]
    return (
        names == ["_metadata"] and get_setting(rows, BROADCAST_BYTES) >= _BITMAP_BYTES
    )


def have_distinct_positions(rows: DataFrame) -> bool:
    """Return whether the rows can be fetched by position and positions are guaranteed unique."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.children().head()
    return node.children().isEmpty() and can_fetch_by_position(rows)


def fetch_by_position(
    rows: DataFrame, selector: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``selector`` keeps, shuffling only the columns it references.

    If the bitmaps exceed the broadcast limit, files are processed in chunks. Each file is still
    read only once to fetch its selected rows.
    """
    indexed = with_columns(rows, **POSITION_EXPRS)
    bitmaps = selector(indexed).groupBy("_file", "_stretch")
    bitmaps = bitmaps.agg(*exprs("bitmap_construct_agg(_bit) AS _bitmap"))
    bitmaps, (n_bitmaps,) = checkpoint_with_aggregates(bitmaps, "count(*)")
    n_chunks = ceil(n_bitmaps * _BITMAP_BYTES / get_setting(rows, BROADCAST_BYTES))

    def fetch_chunk(predicate: str) -> DataFrame:
        chunk_bitmaps = broadcast(bitmaps.filter(predicate))
        joined = indexed.filter(predicate).join(chunk_bitmaps, ["_file", "_stretch"])
        return joined.filter(_IS_BIT_SET).drop("_bitmap", *POSITION_EXPRS)

    if n_chunks <= 1:
        return fetch_chunk("true")
    # Checkpoint sequentially so that executors never hold more than one chunk's bitmaps.
    chunks = (
        saved(fetch_chunk(f"pmod(_file, {n_chunks}) = {index}"))
        for index in range(n_chunks)
    )
    return reduce(DataFrame.union, chunks)
