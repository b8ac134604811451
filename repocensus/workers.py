"""Helpers for processing Arrow batches in Python workers within an executor's limited memory overhead."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with ``limit_batch_size`` applied, calling ``release_memory`` at the end of each task."""
    limit_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)
