"""Utilities for shuffling large numbers of small entries and processing groups of bounded size.

One Spark row per word would be inefficient, so each task packs its entries into one row per shard, with an array
for each column. The shard count scales with the data to keep each shard small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repocensus.llm import arrays
from repocensus.workers import map_batches

_RESULT_BYTES = 1 << 20


def count(spark: SparkSession, min_shards: float) -> int:
    """Round ``min_shards`` up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(min_shards / cores))


def of(values: np.ndarray, shard_count: int) -> np.ndarray:
    """Hash each 64-bit integer to a shard id."""
    return arrays.hash_int64(values) % np.uint64(shard_count)


def pack(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per shard, collecting each column's values into a list."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(arrays.mark_run_starts(shard_ids[order]))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: arrays.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int32), **list_columns}
    )


def unpack(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    return [arrays.from_list_array(rows[name])[0] for name in columns]


def apply(
    packed: DataFrame,
    shard_count: int,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the rows of each shard, using one task per shard."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := [batch for batch in batches if len(batch)]:
            yield from work(pa.Table.from_batches(nonempty_batches)).to_batches()

    return map_batches(
        packed.repartitionById(shard_count, "shard"), process_partition, schema
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    def iter_key_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[name].to_numpy() for name in keys]
            for start, stop in pairwise(
                [*np.flatnonzero(arrays.mark_run_starts(*key_columns)), len(batch)]
            ):
                yield [column[start] for column in key_columns], batch.slice(
                    start, stop - start
                )

    for _, group in groupby(iter_key_runs(), key=lambda run: run[0]):
        yield pa.Table.from_batches([rows for _, rows in group])


def apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run the equivalent of ``groupBy(keys).applyInArrow(work)`` for integer keys, without a JVM round trip per group.

    The caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (work(group) for group in _iter_groups(batches, keys))
        for tables in arrays.batch_by_weight(
            results, lambda result: result.nbytes + 1024, _RESULT_BYTES
        ):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )
