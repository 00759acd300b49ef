"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by key puts all of a key's rows in one task. Instead, rows are range
partitioned into even slices, windows run within each slice, and partial aggregates carry over to
later slices. Only one key can span each boundary, so there are fewer carry values than slices and
they can be broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from homesift.functions.sql import exprs, with_columns
from homesift.operators.skew import saved

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within their ``keys``. Create with ``prepare_ordered_rows``."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows, including all columns added so far."""
        return self.sliced.drop("_slice")

    def with_previous(self, name: str, value: str) -> "OrderedRows":
        """Add the last non-null ``value`` among the key's preceding rows."""
        sort_key = f"if({value} IS NULL, NULL, struct({', '.join(self.order)}))"
        return self._with_earlier(
            name,
            value,
            per_slice=f"max_by({value}, {sort_key})",
            over_earlier=lambda column: f"last({column}, true)",
            combined=lambda local: f"coalesce({local}, _carry)",
        )

    def with_running_count(self, name: str, condition: str = "true") -> "OrderedRows":
        """Add a per-key running count of rows matching ``condition``, including the current row."""
        return self.with_running_total(name, f"if({condition}, 1L, 0L)")

    def with_running_total(self, name: str, value: str) -> "OrderedRows":
        """Add a per-key inclusive running sum of ``value``, which must not be null."""
        return self._with_earlier(
            name,
            value,
            per_slice=f"sum({value})",
            over_earlier=lambda column: f"sum({column})",
            combined=lambda local: f"coalesce(_carry, 0) + coalesce({local}, 0) + {value}",
        )

    def with_surrounding(self, name: str, value: str, n: int) -> "OrderedRows":
        """Collect ``value`` from this row and up to ``n`` rows on either side within its slice."""
        window = f"{self._within_slice} ROWS BETWEEN {n} PRECEDING AND {n} FOLLOWING"
        surrounding = f"collect_list({value}) OVER ({window})"
        return replace(self, sliced=with_columns(self.sliced, **{name: surrounding}))

    @property
    def _within_slice(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)}, _slice ORDER BY {', '.join(self.order)}"

    def _with_earlier(
        self,
        name: str,
        value: str,
        per_slice: str,
        over_earlier: Callable[[str], str],
        combined: Callable[[str], str],
    ) -> "OrderedRows":
        keys = ", ".join(self.keys)
        last_keys = self.sliced.groupBy("_slice").agg(
            expr(f"max(struct({keys})) AS last_key")
        )
        boundary_key_rows = self.sliced.join(
            broadcast(last_keys.select("last_key.*")), list(self.keys), "left_semi"
        )
        carry_window = (
            f"OVER (PARTITION BY {keys} ORDER BY _slice {_PRECEDING_ROWS_FRAME})"
        )
        carry_values = (
            boundary_key_rows.groupBy(*self.keys, "_slice")
            .agg(expr(f"{per_slice} AS _total"))
            .selectExpr(
                *self.keys,
                "_slice",
                f"{over_earlier('_total')} {carry_window} AS _carry",
            )
            .filter("_carry IS NOT NULL")
        )
        local_window = f"OVER ({self._within_slice} {_PRECEDING_ROWS_FRAME})"
        rows = self.sliced.join(broadcast(carry_values), [*self.keys, "_slice"], "left")
        rows = with_columns(
            rows, **{name: combined(f"{over_earlier(value)} {local_window}")}
        )
        return replace(self, sliced=rows.drop("_carry"))


def prepare_ordered_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedRows:
    """Range partition ``rows``. ``keys`` must be non-null and ``order`` unique within each key."""
    partitioned = rows.repartitionByRange(*exprs(*keys, *order))
    # Range boundaries are sampled, so checkpoint to give all later steps the same partitioning.
    sliced = saved(with_columns(partitioned, _slice="spark_partition_id()"))
    return OrderedRows(sliced, tuple(keys), tuple(order))


def with_streaks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Number each key's streaks of consecutive rows with equal ``values`` (gaps and islands).

    Adds a 1-based ``stretch_no``, ``starts_stretch``, and the prior row's values as ``previous``.
    """
    current = f"struct({', '.join(values)})"
    is_streak_start = f"NOT (previous <=> {current})"
    ordered = prepare_ordered_rows(rows, keys, order).with_previous("previous", current)
    numbered = ordered.with_running_count("stretch_no", is_streak_start)
    return with_columns(numbered.rows, starts_stretch=is_streak_start)
