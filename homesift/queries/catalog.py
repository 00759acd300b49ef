"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homesift.queries import (
    cleaning,
    extraction,
    ingestion,
    legacy,
    listings,
    market,
    monitoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    extraction,
    cleaning,
    listings,
    legacy,
    streams,
    monitoring,
    market,
)


def all_queries() -> dict[str, Query]:
    """Return every ``(spark, data_dir)`` function in this package, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
