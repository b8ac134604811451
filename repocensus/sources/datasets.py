"""Readers for large result tables stored as directories of CSV or JSON Lines part files, as written by the sinks."""

from __future__ import annotations

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, json_object_keys
from pyspark.sql.types import StringType, StructField, StructType

from repocensus import storage
from repocensus.functions.csv_text import null_if_missing
from repocensus.functions.expressions import quoted_col

log = logging.getLogger(__name__)

_OVERFLOW_COLUMN = "_overflow"


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV columns as strings, with missing values as null. Pad short rows and drop rows with extra values."""
    reader = spark.read.options(header=True, multiLine=True, escape='"')
    column_names = reader.csv(path).columns
    df = reader.schema(
        StructType(
            [
                StructField(name, StringType())
                for name in (*column_names, _OVERFLOW_COLUMN)
            ]
        )
    ).csv(path)
    return df.filter(isnull(_OVERFLOW_COLUMN)).select(
        [null_if_missing(quoted_col(name)).alias(name) for name in column_names]
    )


def read_json_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines, ordering columns as in the first record rather than alphabetically."""
    df = spark.read.json(path, mode="FAILFAST")
    first_row = spark.read.text(path).select(json_object_keys("value")).first()
    column_order = dict.fromkeys([*(first_row and first_row[0] or []), *df.columns])
    return df.select([quoted_col(name) for name in column_order if name in df.columns])


def read_datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the ``<table>.csv`` and ``<table>.json`` subdirectories into a dict keyed by table name.

    Unreadable datasets are logged and skipped. If two share a stem, the one whose name sorts last takes precedence.
    """
    readers = {"csv": read_csv_dataset, "json": read_json_dataset}
    tables = {}
    for path in storage.glob_descending(spark, f"{folder}/*"):
        match = re.search(r"/([^/]+)\.(csv|json)\Z", path, re.IGNORECASE)
        if not match or match[1] in tables or storage.is_file(spark, path):
            continue
        try:
            tables[match[1]] = readers[match[2].lower()](spark, storage.literal(path))
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Skipping %s, which can't be read: %s", path, error)
    if not tables:
        raise FileNotFoundError(f"No readable CSV or JSON dataset in {folder}")
    return dict(reversed(tables.items()))
