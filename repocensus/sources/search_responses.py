"""Parse saved responses from the code host's repository search API into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    posexplode_outer,
    struct,
    transform,
    when,
)

from repocensus.functions import json_text
from repocensus.functions.expressions import bind

# Output column -> (source field, parser).
_REQUIRED_FIELDS = {
    "name": ("full_name", json_text.as_string),
    "url": ("html_url", json_text.as_string),
    "stars": ("stargazers_count", json_text.as_integer),
    "forks": ("forks_count", json_text.as_integer),
    "size_kb": ("size", json_text.as_integer),
}
_FIELDS = _REQUIRED_FIELDS | {
    "language": ("language", json_text.as_string),
    "updated_at": ("updated_at", json_text.as_string),
    "default_branch": ("default_branch", json_text.as_string),
}


def _parse_item(item: Column) -> Column:
    def to_typed_struct(raw_fields: Column) -> Column:
        values = {
            column: parse(raw_fields[field])
            for column, (field, parse) in _FIELDS.items()
        }
        problem = coalesce(
            when(raw_fields.isNull(), "item is not an object"),
            *(
                when(
                    values[column].isNull(), f"{field} is missing or of the wrong type"
                )
                for column, (field, _) in _REQUIRED_FIELDS.items()
            ),
        )
        return struct(
            *(value.alias(column) for column, value in values.items()),
            problem.alias("problem"),
        )

    return bind(
        json_text.parse_fields(item, [field for field, _ in _FIELDS.values()]),
        to_typed_struct,
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per item, or a single row for a response without items. ``problem`` is the rejection reason.

    Duplicate responses are parsed again to avoid shuffling the bodies, which are far larger than the parsed rows.
    """
    is_success = col("http_status").eqNullSafe(200)
    body = json_text.parse_strict_object(when(is_success, col("body")), ["items"])
    item_arrays_df = responses_df.select(
        "response_id",
        "fetched_at",
        "http_status",
        bind(body["items"], json_text.elements).alias("items"),
    )
    response_problem = when(~is_success, "status is not 200").when(
        isnull("items"), "body is not a JSON object with an array of items"
    )
    return (
        item_arrays_df.select(
            "response_id",
            "fetched_at",
            "items",
            response_problem.alias("response_problem"),
        )
        .select(
            "*",
            posexplode_outer(transform("items", _parse_item)).alias("position", "item"),
        )
        .select(
            "response_id",
            "position",
            "fetched_at",
            *(f"item.{column}" for column in _FIELDS),
            coalesce("response_problem", "item.problem").alias("problem"),
        )
    )


def get_accepted_items(parsed_df: DataFrame) -> DataFrame:
    """Return the valid items from ``parse_responses``. Items from duplicate responses are not deduplicated."""
    return parsed_df.filter("problem is null and position is not null").drop("problem")


def get_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected items and responses from ``parse_responses``. Rejected responses have a null position."""
    return (
        parsed_df.filter("problem is not null")
        .select("response_id", "position", "problem")
        .distinct()
    )
