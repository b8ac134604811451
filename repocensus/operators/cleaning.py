"""Clean a result table of any size that is already loaded as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count
from pyspark.sql.types import DataType, StructType

from repocensus.functions.expressions import quoted_col
from repocensus.functions.numbers import to_number

NUMBER_SUFFIX = "_num"


def flatten_records(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns with dot-separated names. Arrays are not exploded."""

    def flatten_column(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_column(
                    column[field.name], f"{name}.{field.name}", field.dataType
                )
        else:
            yield column.alias(name)

    return df.select(
        [
            leaf
            for f in df.schema
            for leaf in flatten_column(quoted_col(f.name), f.name, f.dataType)
        ]
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim column names and add a numeric suffix to duplicates, ignoring case because Spark is case-insensitive."""
    names: dict[str, str] = {}
    for header in df.columns:
        name, suffix = header.strip(), 0
        while name.lower() in names:
            suffix += 1
            name = f"{header.strip()}.{suffix}"
        names[name.lower()] = name
    return df.toDF(*names.values())


def with_numeric_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add a ``_num`` column with the parsed numeric values of each given string column."""
    return df.select(
        "*",
        *(
            to_number(quoted_col(name)).alias(name + NUMBER_SUFFIX)
            for name in column_names
        ),
    )


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Cast fully numeric string columns to a numeric type, and add a ``_num`` column for partly numeric ones.

    All columns are profiled in a single aggregation.
    """
    string_cols = {
        name: quoted_col(name) for name, data_type in df.dtypes if data_type == "string"
    }
    if not string_cols:
        return df
    profiles = df.agg(
        *(
            array(count(col), count(to_number(col)), count(col.try_cast("bigint")))
            for col in string_cols.values()
        )
    ).first()
    cast_cols, mixed_cols = {}, []
    for (name, col), (non_null_count, numeric_count, integer_count) in zip(
        string_cols.items(), profiles
    ):
        if 0 < numeric_count < non_null_count:
            mixed_cols.append(name)
        elif numeric_count:
            cast_cols[name] = col.try_cast(
                "bigint" if integer_count == non_null_count else "double"
            )
    return normalize_headers(
        with_numeric_columns(df.withColumns(cast_cols), mixed_cols)
    )
