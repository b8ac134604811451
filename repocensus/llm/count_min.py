"""A count-min sketch of arbitrary width for finding candidate duplicates among 64-bit keys.

The sketch (Cormode and Muthukrishnan, 2005) has ``DEPTH`` rows of counters. Each key increments one counter per row,
and their minimum never underestimates its true count. Here the rows are split into blocks of 64 columns and all of a
key's counters are in one block, so a lookup takes a single join. Counters saturate at 2, enough to detect duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr

from repocensus.llm import arrays, shards
from repocensus.operators.skew import join_hot_keys
from repocensus.workers import map_batches
from repocensus.workspace import materialize

DEPTH = 3
_COLUMN_BITS = 6
_COLUMNS = 1 << _COLUMN_BITS
_BLOCKS_PER_SHARD = 1 << 14
_KEYS_PER_SKETCH = 500_000


class Sketch(NamedTuple):
    blocks: int
    full: DataFrame
    """Each ``block`` with a saturated counter in every row. ``masks`` holds one bitmask of those counters per row."""


def _build_partition_sketches(
    batches: Iterator[pa.RecordBatch], blocks: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the counters incremented by a partition's keys, grouped by shard. Zero counters are not stored."""
    key_batches = ([arrays.from_list_array(batch["keys"])[0]] for batch in batches)
    for [keys] in arrays.coalesce_batches(key_batches, _KEYS_PER_SKETCH):
        block = (keys >> (DEPTH * _COLUMN_BITS)) % blocks
        indices = [
            (block * DEPTH + row) * _COLUMNS + (keys >> (row * _COLUMN_BITS)) % _COLUMNS
            for row in range(DEPTH)
        ]
        counters, counts = np.unique(np.concatenate(indices), return_counts=True)
        block, block_offset = np.divmod(counters, DEPTH * _COLUMNS)
        shard_offset = (block // count * DEPTH * _COLUMNS + block_offset).astype(
            np.int32
        )
        yield shards.pack(
            block % count,
            counter=shard_offset,
            count=np.minimum(counts, 2).astype(np.int8),
        )


def _merge_shard(rows: pa.Table, count: int) -> pa.Table:
    counters, counts = shards.unpack(rows, "counter", "count")
    size = (int(counters.max()) // (DEPTH * _COLUMNS) + 1) * DEPTH * _COLUMNS
    masks = (
        np.packbits(np.bincount(counters, counts, size) >= 2, bitorder="little")
        .view("<i8")
        .reshape(-1, DEPTH)
    )
    candidate_blocks = np.flatnonzero(masks.all(axis=1))
    mask_lists = arrays.to_list_array(
        masks[candidate_blocks].ravel(), np.arange(len(candidate_blocks) + 1) * DEPTH
    )
    return pa.table(
        {
            "block": candidate_blocks * count + rows["shard"][0].as_py(),
            "masks": mask_lists,
        }
    )


def build_sketch(df: DataFrame, width: int) -> Sketch:
    """Build a sketch of how many rows contain each key in ``keys``. Keys must be uniformly distributed hashes."""
    num_blocks = width // _COLUMNS + 1
    num_shards = shards.count(df.sparkSession, num_blocks / _BLOCKS_PER_SHARD)
    distinct_keys = df.select(array_distinct("keys").alias("keys"))
    sketch_fn = partial(_build_partition_sketches, blocks=num_blocks, count=num_shards)
    partial_sketches = map_batches(
        distinct_keys, sketch_fn, "shard int, counter array<int>, count array<byte>"
    )
    merged = shards.apply(
        partial_sketches,
        num_shards,
        partial(_merge_shard, count=num_shards),
        "block long, masks array<long>",
    )
    return Sketch(num_blocks, materialize(merged))


def filter_repeated_keys(rows: DataFrame, sketch: Sketch) -> DataFrame:
    """Keep rows whose ``key`` has an estimated count of at least 2. Allows false positives but no false negatives."""
    keyed_rows = rows.withColumn(
        "block",
        expr(f"pmod(shiftright(key, {DEPTH * _COLUMN_BITS}), {sketch.blocks}L)"),
    )
    columns = (
        f"int(pmod(shiftright(key, {row * _COLUMN_BITS}), {_COLUMNS}))"
        for row in range(DEPTH)
    )
    is_saturated = (
        f"getbit(masks[{row}], {column}) = 1" for row, column in enumerate(columns)
    )
    return (
        join_hot_keys(keyed_rows, sketch.full, ["block"])
        .filter(" and ".join(is_saturated))
        .select(rows.columns)
    )
