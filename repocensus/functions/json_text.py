"""Strict, type-aware JSON reading with built-in functions.

``from_json`` ignores text after the first value, and reads both ``5`` and ``"5"`` into the same string. To keep
the two apart, values travel as *tagged text*: a string is ``STRING_TAG`` followed by its characters, any other
value is its JSON text, and null is null. Strings nested in an object or array keep their tags, so such a value
can be taken apart further with ``fields``, ``entries`` and ``elements``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    startswith,
    struct,
    substr,
    transform,
    when,
)

from repocensus.functions.expressions import bind

STRING_TAG = "'"

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _string_struct_ddl(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


def parse_strict_object(text: Column, names: Iterable[str]) -> Column:
    """The named top-level members as tagged text, or null unless ``text`` is exactly one strict JSON object.

    The text is parsed as the first of two array elements. The second holds an untagged string, which the text
    cannot imitate, so finding it in its place proves that nothing follows the object.
    """
    tagged = regexp_replace(text, _NEXT_STRING_VALUE, f"$1{STRING_TAG}$2")
    wrapped = concat(lit('{"pair":['), tagged, lit(',{"_end":"end"}]}'))
    schema = f"pair array<{_string_struct_ddl([*names, '_end'])}>, malformed string"

    def first_if_whole(parsed: Column) -> Column:
        pair = parsed["pair"]
        return when(
            isnull(parsed["malformed"]) & (get(pair, 1)["_end"] == "end"), get(pair, 0)
        )

    return bind(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), first_if_whole)


def tag_string(text: Column) -> Column:
    return concat(lit(STRING_TAG), text)


def is_string(value: Column) -> Column:
    return startswith(value, lit(STRING_TAG))


def is_array(value: Column) -> Column:
    return startswith(value, lit("["))


def is_object(value: Column) -> Column:
    return startswith(value, lit("{"))


def json_type(value: Column) -> Column:
    """'string', 'array', 'object', 'boolean' or 'number'; null for null."""
    return (
        when(is_string(value), "string")
        .when(is_array(value), "array")
        .when(is_object(value), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(isnotnull(value), "number")
    )


def as_string(value: Column) -> Column:
    """The characters of a string; null for any other value."""
    return when(is_string(value), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """The characters of a string, or the JSON text of any other value."""
    return coalesce(as_string(value), value)


def as_integer(value: Column) -> Column:
    """A JSON integer that fits 64 bits; null for any other value."""
    return value.try_cast("bigint")


def parse_fields(value: Column, names: Iterable[str]) -> Column:
    """The named members of an object, as a struct; null for any other value."""
    return from_json(
        when(is_object(value), value), _string_struct_ddl(names), _STRICT_JSON_OPTIONS
    )


def elements(value: Column) -> Column:
    """The elements of an array; null for any other value."""
    return from_json(when(is_array(value), value), "array<string>")


def parse_entries(value: Column) -> Column:
    """The (key, value) entries of an object, of repeated keys the last; null for any other value."""

    def first_of_each_key(in_order: Column) -> Column:
        firsts = F.filter(
            in_order,
            lambda entry, at: ~entry["key"].eqNullSafe(get(in_order, at - 1)["key"]),
        )
        return firsts["pair"]

    def last_of_each_key(pairs: Column) -> Column:
        last_first = transform(
            pairs,
            lambda pair, at: struct(pair["key"].alias("key"), -at, pair.alias("pair")),
        )
        has_repeats = array_size(array_distinct(pairs["key"])) < array_size(pairs)
        return when(
            has_repeats, bind(sort_array(last_first), first_of_each_key)
        ).otherwise(pairs)

    members = from_json(when(is_object(value), value), "map<string, string>")
    return bind(map_entries(members), last_of_each_key)


def member_count(value: Column) -> Column:
    """The distinct keys of an object or the length of an array; 0 for any other value."""
    return (
        when(is_object(value), array_size(array_distinct(json_object_keys(value))))
        .when(is_array(value), json_array_length(value))
        .otherwise(0)
        .cast("bigint")
    )
