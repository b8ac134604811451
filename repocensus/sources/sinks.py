"""Writers for Parquet, CSV and JSON datasets.

Each writer creates missing directories, overwrites any existing dataset at the path and returns a DataFrame backed
by the written files, so downstream steps reuse the output instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, isnan, struct, to_csv, to_json, unhex, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from repocensus.functions.expressions import quoted_col
from repocensus.functions.numbers import finite_or_null
from repocensus.storage import literal
from repocensus.workspace import run_concurrently

# Parquet falls back to plain encoding once a column's dictionary exceeds this size (1 MB by default).
LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 8 << 20}

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default charToEscapeQuoteEscaping, the reader drops NUL characters inside quoted fields.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}
_NESTED_TYPES = (ArrayType, MapType, StructType)
_FLOAT_TYPES = (DoubleType, FloatType)


def _convert_columns(
    rows: DataFrame, schema: StructType, convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    return rows.select(
        [
            convert(quoted_col(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _encode_for_csv(column: Column, data_type: DataType) -> Column:
    """Encode a column for CSV: nested values as JSON, binary as hex, and NaN as null."""
    if isinstance(data_type, _NESTED_TYPES):
        return to_json(column, {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"})
    if isinstance(data_type, BinaryType):
        return F.hex(column)
    return (
        when(~isnan(column), column) if isinstance(data_type, _FLOAT_TYPES) else column
    )


def _decode_from_csv(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        return from_json(column, data_type, _TIMESTAMP_OPTIONS)
    return unhex(column) if isinstance(data_type, BinaryType) else column


def stringify(rows: DataFrame) -> DataFrame:
    """Convert all columns to strings for text-only tools. Timestamps are formatted as ISO 8601 in UTC."""

    def to_string(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampType):
            return when(column.isNotNull(), to_csv(struct(column), _TIMESTAMP_OPTIONS))
        return _encode_for_csv(column, data_type).cast("string")

    return _convert_columns(rows, rows.schema, to_string)


def write_table(rows: DataFrame, path: str, **options: int | str) -> DataFrame:
    rows.write.options(**options).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write multiple tables concurrently with ``write_table``, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *(
            partial(write_table, rows, f"{folder}/{name}")
            for name, rows in tables.items()
        ),
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV with a header per part file. Lossless except that empty strings and NaN read back as null."""
    csv_df = _convert_columns(rows, rows.schema, _encode_for_csv)
    # In a single-column table, an unquoted null would be a blank line, which readers skip.
    csv_df.write.options(**_CSV_OPTIONS, quoteAll=len(csv_df.columns) == 1).csv(
        path, mode="overwrite"
    )
    reader = rows.sparkSession.read.schema(csv_df.schema).options(**_CSV_READ_OPTIONS)
    return _convert_columns(reader.csv(literal(path)), rows.schema, _decode_from_csv)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write strict JSON Lines with explicit nulls. NaN and infinite values become null."""
    sanitized_df = _convert_columns(
        rows,
        rows.schema,
        lambda column, data_type: (
            finite_or_null(column) if isinstance(data_type, _FLOAT_TYPES) else column
        ),
    )
    sanitized_df.write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields=False).json(
        path, mode="overwrite"
    )
    return read_json(rows.sparkSession, path, rows.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset written by ``write_json``."""
    return (
        spark.read.schema(schema)
        .options(**_TIMESTAMP_OPTIONS, mode="FAILFAST")
        .json(literal(path))
    )


WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_json}
