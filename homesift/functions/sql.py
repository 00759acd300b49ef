"""Helpers for composing Spark SQL expressions."""

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quote(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    # Spark applies variable substitution to "${...}", even inside a literal.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def quote_all(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals."""
    return ", ".join(map(quote, values))


def collection_literal(value: Any, data_type: str) -> str:
    """Encode an array or map of any size as one expression that the optimizer constant-folds."""
    return f"from_json({quote(json.dumps(value, ensure_ascii=False))}, '{data_type}')"


def let(name: str, value: str, body: Callable[[str], str]) -> str:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    if value.isidentifier():
        return body(value)
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods that don't accept SQL, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(value) for name, value in expressions.items()})


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines a column's expression into every filter pushed below its projection.
    Producing the column with a generator prevents this, as those filters can't be pushed below it.
    """
    fields = ", ".join(f"'{name}', {value}" for name, value in expressions.items())
    return rows.selectExpr("*", f"inline_outer(array(named_struct({fields})))")
