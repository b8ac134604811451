"""Parsers for the CSV and JSON files in results folders, where each file has its own schema.

A single Spark job reads all files, producing one row per file with its ``columns`` and ``records``. A record is an
array of cells in column order. Each cell is a tagged string (see ``json_text``), which preserves its JSON type.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from repocensus.functions import csv_text, json_text
from repocensus.functions.expressions import bind
from repocensus.functions.json_text import STRING_TAG
from repocensus.functions.text import is_not_blank, matches, strip
from repocensus.operators.skew import broadcast_if_small
from repocensus.workspace import materialize

_TABLE_DDL = "columns array<string>, records array<array<string>>, envelope_key string, problem string"
_TABLE_TYPE = pa.struct(
    {
        "columns": pa.list_(pa.string()),
        "records": pa.list_(pa.list_(pa.string())),
        "envelope_key": pa.string(),
        "problem": pa.string(),
    }
)
_FILE_COLUMNS = ("file_id", "folder", "file_name", "modified_at")


class _RawNumber(str):
    """A JSON number preserved as its original text."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can express but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _serialize_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_serialize_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{_serialize_json(key)}:{_serialize_json(member)}' for key, member in value.items())}}}"
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _flatten(record: dict, prefix: str = "") -> Iterator[tuple[str, str | None]]:
    for key, value in record.items():
        if isinstance(value, dict):
            yield from _flatten(value, f"{prefix}{key}.")
        else:
            cell = STRING_TAG + value if type(value) is str else _serialize_json(value)
            yield _sanitize_surrogates(prefix + key).strip(), (
                None if value is None else _sanitize_surrogates(cell)
            )


def _parse_json_table(content: bytes) -> dict:
    """Parse a JSON file in Python, since Spark's JSON functions can't handle arbitrary nesting and keep key order."""
    try:
        document = json.loads(
            content.decode(),
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_constant,
        )
        records, envelope_key = document if isinstance(document, list) else [], None
        if isinstance(document, dict):
            arrays = (
                (_sanitize_surrogates(key), value)
                for key, value in document.items()
                if isinstance(value, list)
            )
            envelope_key, records = next(arrays, (None, [document]))
        if not all(isinstance(record, dict) for record in records):
            return {"problem": "a record is not an object"}
        flat_records = [dict(_flatten(record)) for record in records]
    except (ValueError, RecursionError) as error:
        return {"problem": f"not strict UTF-8 JSON: {error}"}
    columns = list(dict.fromkeys(name for record in flat_records for name in record))
    rows = [[record.get(name) for name in columns] for record in flat_records]
    return {"columns": columns, "records": rows, "envelope_key": envelope_key}


def _parse_json_batch(contents: pa.Array) -> pa.Array:
    tables = [
        _parse_json_table(content) if content else {"problem": "no content"}
        for content in contents.to_pylist()
    ]
    return pa.array(tables, _TABLE_TYPE)


def _from_json(content: Column) -> Column:
    return arrow_udf(_parse_json_batch, _TABLE_DDL)(content)


def _from_csv(content: Column) -> Column:
    null_col = lit(None)

    def build_table(
        columns: Column = null_col,
        records: Column = null_col,
        problem: str | None = None,
    ) -> Column:
        return struct(columns, records, null_col, lit(problem)).cast(
            f"struct<{_TABLE_DDL}>"
        )

    def tag_cells(record: Column) -> Column:
        return transform(
            record, lambda field: json_text.tag_string(csv_text.null_if_missing(field))
        )

    def parse_records(records: Column) -> Column:
        header = get(records, 0)
        data_rows = F.filter(
            records,
            lambda record, i: (i > 0) & (array_size(record) <= array_size(header)),
        )
        return build_table(
            transform(header, lambda name: strip(name)), transform(data_rows, tag_cells)
        )

    def parse_text(text: Column) -> Column:
        return (
            when(
                content.isNull() | ~is_not_blank(text),
                build_table(problem="no content"),
            )
            .when(text.isNull(), build_table(problem="not UTF-8"))
            .when(
                ~csv_text.has_balanced_quotes(text),
                build_table(problem="a quote is never closed"),
            )
            .otherwise(
                bind(
                    transform(csv_text.split_records(text), csv_text.split_fields),
                    parse_records,
                )
            )
        )

    return bind(
        regexp_replace(try_validate_utf8(content.cast("string")), r"\A\x{FEFF}", ""),
        parse_text,
    )


def has_suffix(suffixes: str = "csv|json") -> Column:
    """Check whether a file is at the top level of its folder and has one of the suffixes (case-insensitive)."""
    return matches("file_name", rf"(?i)[^/]*\.(?:{suffixes})")


def _expand_parsed_table(files_df: DataFrame, table: Column) -> DataFrame:
    # A generator blocks predicate pushdown, which would otherwise cause each file to be parsed repeatedly.
    return files_df.select(*_FILE_COLUMNS, inline(array(table)))


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse the CSV files. Records longer than the header are dropped; shorter ones are kept without padding."""
    return _expand_parsed_table(
        files_df.filter(has_suffix("csv")), _from_csv(col("content"))
    )


def parse_json_files(files_df: DataFrame) -> DataFrame:
    """Parse the JSON files, flattening nested objects into dot-separated column names.

    Records come from a top-level array or from an object's first array field, whose key is reported as
    ``envelope_key``. An object without an array yields one record, and a scalar yields none.
    """
    return _expand_parsed_table(
        files_df.filter(has_suffix("json")), _from_json(col("content"))
    )


def load_tables(files_df: DataFrame) -> DataFrame:
    """Parse the files and return each with its ``table_name``, ``row_count`` and ``status``.

    The status is 'ignored' unless the name has a stem and a CSV or JSON suffix, 'unreadable' if parsing fails,
    'replaced' if a readable file with the same stem sorts later by name, and 'loaded' otherwise. Files are parsed
    once and materialized, and replaced files are identified without reading their records.
    """
    content = col("content")
    is_json = has_suffix("json")
    table = when(has_suffix("csv"), _from_csv(content)).otherwise(
        _from_json(when(is_json, content))
    )
    stem = nullif(
        regexp_extract("file_name", r"(?i)\A([^/]+)\.(?:csv|json)\z", 1), lit("")
    )
    is_readable = isnotnull("table_name") & isnull("problem")
    df = _expand_parsed_table(files_df, table).withColumn("table_name", stem)
    df = materialize(
        df.withColumn(
            "row_count", when(is_readable, array_size("records")).cast("bigint")
        )
    )

    # Only case variants of the two suffixes can share a stem, so each window partition is small.
    next_file = lead("file_name").over(
        Window.partitionBy("folder", "table_name").orderBy("file_name")
    )
    replaced_df = (
        df.filter(is_readable)
        .select("file_id", isnotnull(next_file).alias("replaced"))
        .filter("replaced")
    )
    status = (
        when(isnull("table_name"), "ignored")
        .when(~is_readable, "unreadable")
        .when(col("replaced"), "replaced")
        .otherwise("loaded")
    )
    return df.join(broadcast_if_small(replaced_df), "file_id", "left").select(
        *df.columns, status.alias("status")
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(has_suffix() & isnotnull("problem")).select(
        *_FILE_COLUMNS, "problem"
    )


def cells(tables_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode tables into one row per cell, including nulls: ``row_no``, ``column_no``, ``column_name``, ``cell``.

    A table without records yields one row per column, with a null ``row_no``. A table without columns yields one
    row per record, with a null ``column_no``.
    """
    return (
        tables_df.select(
            *keep_cols, "columns", posexplode_outer("records").alias("row_no", "record")
        )
        .select(
            *keep_cols,
            "row_no",
            "record",
            posexplode_outer("columns").alias("column_no", "column_name"),
        )
        .select(
            *keep_cols,
            "row_no",
            "column_no",
            "column_name",
            get("record", "column_no").alias("cell"),
        )
        .withColumn("row_no", col("row_no").cast("bigint"))
    )
