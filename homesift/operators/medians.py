"""Exact medians for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.operators.skew import HotKeys, lookup_join

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy; the margin is 3x that.
_PERCENTILE_ACCURACY = 20_000
_QUANTILE_MARGIN = 3 / _PERCENTILE_ACCURACY


def compute_grouped_medians(
    rows: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact median of each column in ``medians``, plus ``extra_aggs``, per group.

    Spark's ``median`` holds all distinct values of a group in one task's memory. For hot groups,
    approximate percentiles first bound the median and all values are clamped to those bounds. This
    preserves the median while leaving at most one distinct value per 2,500 rows.

    ``rows`` is read several times, so it should be checkpointed or cheap to recompute.
    """
    rows = with_columns(rows, _group=f"struct({', '.join(keys)})")
    hot_rows = HotKeys(rows, ["_group"]).with_task_counts(rows).filter("_n_tasks > 1")
    quantiles = f"array({0.5 - _QUANTILE_MARGIN}D, {0.5 + _QUANTILE_MARGIN}D)"
    bounds = hot_rows.groupBy("_group").agg(
        *exprs(
            *(
                f"percentile_approx({value}, {quantiles}, {_PERCENTILE_ACCURACY}) AS _around_{name}"
                for name, value in medians.items()
            )
        )
    )
    median_aggs = [
        f"median({_clamp(value, f'_around_{name}')}) AS {name}"
        for name, value in medians.items()
    ]
    rows_with_bounds = lookup_join(rows, bounds, ["_group"], "left")
    return rows_with_bounds.groupBy(*keys).agg(*exprs(*extra_aggs, *median_aggs))


def _clamp(value: str, bounds: str) -> str:
    low, high = f"{bounds}[0]", f"{bounds}[1]"
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"
