"""Numeric helpers, including parsers for inconsistently formatted numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_like,
    rpad,
    var_pop,
    when,
)

from repocensus.functions.expressions import ColumnOrName, zero_if_null
from repocensus.functions.text import matches

# Captures sign, integer part, fraction and exponent. Spark's cast would also accept '3d', 'NaN' and 'inf'.
_NUMBER = r"\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+"
_BIGINT_DIGITS = 19


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < float("inf"), number)


def to_number(text: Column) -> Column:
    """Parse a string as a finite double. Return null for invalid input."""
    return when(matches(text, _NUMBER), finite_or_null(text.try_cast("double")))


def truncate_to_bigint(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero. Return null for invalid input or on overflow.

    The decimal point is shifted with string operations because a double would lose precision on large counts.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    decimal_pos = length(integer_part) + zero_if_null(exponent.try_cast("double"))
    width = least(greatest(decimal_pos, lit(0)), length(text) + _BIGINT_DIGITS).cast(
        "int"
    )
    truncated = concat(sign, lit("0"), rpad(concat(integer_part, fraction), width, "0"))
    return (
        when(matches(text, r"\d++"), text)
        .when(matches(text, _NUMBER), truncated)
        .try_cast("bigint")
    )


def to_count(text: Column) -> Column:
    """Parse a count for reporting. Missing and invalid values default to 0; negative values are preserved."""
    return zero_if_null(truncate_to_bigint(text))


def is_negative(text: ColumnOrName) -> Column:
    """Check whether a numeric string is negative, including values that would truncate to zero."""
    return regexp_like(text, lit(r"\A\s*+-[0.]*+[1-9]"))


def variance(values: ColumnOrName) -> Column:
    """Aggregate the population variance. Constant input gives exactly 0, avoiding ``var_pop`` rounding error."""
    return when(F.min(values) < F.max(values), var_pop(values)).otherwise(0.0)


def vuln_ratio(vulnerable_count: Column, dependency_count: Column) -> Column:
    """Return the ratio of vulnerable to total dependencies, or null unless the total is positive. May exceed 1."""
    return when(dependency_count > 0, vulnerable_count / dependency_count)
