"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    sort_array,
    transform,
)

type ColumnOrName = Column | str


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark's subexpression elimination only applies outside conditional branches and lambdas, so a parse expression
    referenced three times in a ``when`` would otherwise run three times.
    """
    return get(transform(array(value), lambda x: func(x)), 0)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def empty_array_if_null(strings: ColumnOrName) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(strings, expr("cast(array() as array<string>)"))


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate distinct non-null values in ascending order. Values are deduplicated map-side, before the shuffle."""
    return sort_array(collect_set(value))


def quoted_col(name: str) -> Column:
    """Return the top-level column with this exact name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")
