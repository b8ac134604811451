"""Parse and classify advisory ids, supporting several list formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from repocensus.functions.expressions import bind, empty_array_if_null
from repocensus.functions.text import matches, strip, unquote

CVE_PATTERN = r"(?i)CVE-(\d{4})-\d{4,}"
GHSA_PATTERN = r"(?i)GHSA(?:-[a-z\d]{4}){3}"

_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
# Fast path: most lists contain only simple quoted ids and don't need the JSON parser.
_SIMPLE_ID_PATTERN = r"[\w-]++"
_SIMPLE_LIST_PATTERN = rf"""\[(?: *+(?:"{_SIMPLE_ID_PATTERN}"|'{_SIMPLE_ID_PATTERN}')(?:,|(?=\])))*+ *+\]"""
_LITERAL_CANDIDATE_PATTERN = (
    r"""(?s)\[\s*+(?:[-\d"'\[{]|true|false|null|None|(?=\])).*\]"""
)
# Safe as an element delimiter because a well-formed literal contains no raw control characters.
_SEPARATOR = "\x01"
_LITERAL_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _strip_and_drop_empty(strings: Column) -> Column:
    return array_remove(array_compact(transform(strings, lambda text: strip(text))), "")


def clean_id_array(ids: Column) -> Column:
    """Drop null and blank elements, then strip and unquote the rest. Order and duplicates are preserved."""
    return empty_array_if_null(
        transform(_strip_and_drop_empty(ids), lambda text: unquote(text))
    )


def _extract_raw_elements(literal: Column) -> Column:
    """Return the raw text of each top-level element in a well-formed list literal."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        delimited = regexp_replace(
            token, rf"""\G((?:{_STRING_PATTERN}|[^"',]++)*+),""", f"$1{_SEPARATOR}"
        )
        text = concat(acc["text"], when(depth == 0, delimited).otherwise(token))
        return struct(depth.alias("depth"), text.alias("text"))

    content = substr(literal, lit(2), length(literal) - 2)
    tokens = regexp_extract_all(
        content, lit(rf"""[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}"']++)++"""), 0
    )
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return split(aggregate(tokens, initial_state, consume_token)["text"], _SEPARATOR)


def _parse_list_literal(text: Column) -> Column:
    """Parse a JSON list, allowing single quotes, None and a trailing comma. Return null for invalid input."""
    as_json = regexp_replace(
        text, rf"""\G((?:{_STRING_PATTERN}|[^"'N]++)*+)None""", "$1null"
    )
    as_json = regexp_replace(as_json, r"(?<=[^\s\[])(\s*+),(\s*+\])\z", "$1$2")
    # The parser ignores trailing text, so require it to reach a sentinel list that the input cannot forge.
    sentinel = md5(text)
    wrapped = concat(lit('{"pair":['), as_json, lit(',["'), sentinel, lit('"]]}'))

    def raw_if_not_string(value: Column, raw_text: Column) -> Column:
        return when(
            isnotnull(value) & raw_text.rlike(r"""\A\s*+[^"']"""), raw_text
        ).otherwise(value)

    def unwrap_if_valid(parsed: Column) -> Column:
        pair = parsed["pair"]
        is_valid = isnull(parsed["malformed"]) & (get(pair, 1) == array(sentinel))
        return when(
            is_valid,
            _strip_and_drop_empty(
                zip_with(get(pair, 0), _extract_raw_elements(text), raw_if_not_string)
            ),
        )

    parsed = from_json(
        wrapped, "pair array<array<string>>, malformed string", _LITERAL_OPTIONS
    )
    return when(
        matches(text, _LITERAL_CANDIDATE_PATTERN), bind(parsed, unwrap_if_valid)
    )


def parse_id_text(text: Column) -> Column:
    """Parse ids from a JSON or single-quoted list, falling back to comma-separated text. Never returns null."""

    def parse(stripped: Column) -> Column:
        fallback_ids = clean_id_array(split(btrim(stripped, lit("[] ")), ","))
        return when(
            matches(stripped, _SIMPLE_LIST_PATTERN),
            regexp_extract_all(stripped, lit(_SIMPLE_ID_PATTERN), 0),
        ).when(
            ~matches(stripped, "(?i)nan|"),
            coalesce(_parse_list_literal(stripped), fallback_ids),
        )

    return empty_array_if_null(bind(strip(text), parse))


def parse_ids(id_array: Column, id_text: Column) -> Column:
    """Return the ids from the array column, falling back to the text column when the array is null."""
    return when(isnotnull(id_array), clean_id_array(id_array)).otherwise(
        parse_id_text(id_text)
    )


def sorted_distinct_ids(ids: Column) -> Column:
    """Return the distinct non-empty ids in ascending order."""
    return sort_array(array_distinct(array_remove(ids, "")))


def id_scheme(advisory_id: Column) -> Column:
    return (
        when(matches(advisory_id, CVE_PATTERN), "CVE")
        .when(matches(advisory_id, GHSA_PATTERN), "GHSA")
        .otherwise("other")
    )


def cve_year(advisory_id: Column) -> Column:
    """Extract the year from a CVE id. Return null for other ids."""
    return regexp_extract(advisory_id, rf"\A{CVE_PATTERN}\z", 1).try_cast("int")
