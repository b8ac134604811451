"""Parse and format CSV file contents stored in a column, where each row may have a different header.

Spark's CSV reader and ``from_csv`` require a single schema for all input, so these helpers use regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    contains,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    transform,
    when,
)

from repocensus.functions.text import is_not_blank, matches

# Field values treated as null, whether quoted or not.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep long fields from overflowing the JVM's stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)"({_INSIDE_QUOTES})"(.*)'


def has_balanced_quotes(text: Column) -> Column:
    return matches(text, rf"{_RECORD}(?:\r?\n{_RECORD})*+")


def split_records(text: Column) -> Column:
    """Split CSV text into records on unquoted LF or CRLF, dropping blank lines."""
    records = regexp_extract_all(text, lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1)
    return F.filter(records, lambda record: is_not_blank(record))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. A quote is special only at the start of a field."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        unquoted = concat(unescaped, regexp_extract(field, _QUOTED_FIELD, 2))
        return when(startswith(field, lit('"')), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(contains(record, lit('"')), transform(fields, unquote_field)).otherwise(
        split(record, ",")
    )


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*MISSING_VALUES), field)


def join_fields(fields: Column) -> Column:
    """Format a string array as a CSV record, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'(?U)[",\r\n]|\A\s'), quoted).otherwise(field)

    record = array_join(transform(fields, quote_if_needed), ",", "")
    # Quote a single empty field so that readers don't skip the record as a blank line.
    return regexp_replace(record, r"\A\z", '""')
