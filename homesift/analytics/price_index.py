"""Monthly price index that controls for changes in the mix of listed locations.

The model is ``ln(unit price) = location effect + month effect``, fitted by least squares. There are
many locations and few months, so the location fixed effects are eliminated algebraically
(Frisch-Waugh-Lovell theorem). Spark aggregates the reduced system, one equation per calendar month,
which is solved directly without iterating over the data.

The pandas functions that run on executors are nested so that they are pickled by value and
executors do not need the package installed.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from homesift.analytics.market import MARKET_KEYS, priced_ads
from homesift.functions.dates import month_start
from homesift.functions.sql import exprs

_EQUATION_SCHEMA = "transaction string, month int, other_month int, overlap double, n_ads long, excess double"
_INDEX_SCHEMA = "transaction string, month int, n_ads long, price_index double"


def price_index(listings: DataFrame) -> DataFrame:
    """Compute the monthly price index for sales and for rents, with the earliest month as base 100.

    The index is null for months not connected to the base month by a chain of shared locations.
    """
    index_df = _solve_normal_equations(
        _build_normal_equations(_aggregate_monthly_totals(listings))
    )
    return index_df.selectExpr(
        "transaction",
        "date_from_unix_date(month) AS month_start",
        "n_ads",
        "price_index",
    )


def _aggregate_monthly_totals(listings: DataFrame) -> DataFrame:
    """Return one row per market with arrays of months, ad counts and summed log unit prices."""
    ads = priced_ads(listings).where(
        "location IS NOT NULL AND transaction IN ('Sale', 'Rent')"
    )
    return (
        ads.groupBy(
            *exprs(*MARKET_KEYS, f"unix_date({month_start('fetched_at')}) AS month")
        )
        .agg(*exprs("count(*) AS n", "sum(ln(price) - ln(area)) AS total"))
        .groupBy(*MARKET_KEYS)
        .agg(*exprs("collect_list(struct(month, n, total)) AS months"))
        .select("transaction", "months.month", "months.n", "months.total")
    )


def _build_normal_equations(markets: DataFrame) -> DataFrame:
    """Build the normal equations as the non-zero entries of a month-by-month matrix.

    ``overlap`` measures how strongly shared locations connect two months. Diagonal entries also
    hold the month's ``n_ads`` and ``excess``, the sum of its log prices demeaned by location.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for transaction, group in batch.groupby("transaction"):
                exploded = group.explode(["month", "n", "total"]).astype(
                    {"n": float, "total": float}
                )
                pivoted = exploded.pivot(columns="month", values=["n", "total"]).fillna(
                    0
                )
                months = pivoted.n.columns
                counts = pivoted.n.to_numpy()
                totals = pivoted.total.to_numpy()
                weights = counts / counts.sum(axis=1, keepdims=True)
                excess = (totals - weights * totals.sum(axis=1, keepdims=True)).sum(
                    axis=0
                )
                overlap = weights.T @ counts
                row_idx, col_idx = overlap.nonzero()
                yield pd.DataFrame(
                    {
                        "transaction": transaction,
                        "month": months[row_idx],
                        "other_month": months[col_idx],
                        "overlap": overlap[row_idx, col_idx],
                        "n_ads": counts.sum(axis=0).astype("int64")[row_idx],
                        "excess": excess[row_idx],
                    }
                )

    terms = markets.mapInPandas(compute_partial_sums, _EQUATION_SCHEMA).groupBy(
        "transaction", "month", "other_month"
    )
    return terms.agg(
        *exprs(
            *(f"sum({column}) AS {column}" for column in ("overlap", "n_ads", "excess"))
        )
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    def solve(terms: pd.DataFrame) -> pd.DataFrame:
        months = terms[terms.month == terms.other_month].sort_values("month")
        overlap = terms.pivot(index="month", columns="other_month", values="overlap")
        overlap = overlap.fillna(0).to_numpy()
        connected = np.arange(len(months)) == 0
        while not np.array_equal(
            connected, reachable := overlap[connected].any(axis=0)
        ):
            connected = reachable
        free_idx = np.flatnonzero(connected)[1:]
        matrix = np.diag(months.n_ads) - overlap
        effects = np.where(connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            matrix[np.ix_(free_idx, free_idx)], months.excess.to_numpy()[free_idx]
        )
        return months[["transaction", "month", "n_ads"]].assign(
            price_index=100 * np.exp(effects)
        )

    return equations.groupBy("transaction").applyInPandas(solve, _INDEX_SCHEMA)
