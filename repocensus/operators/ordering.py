"""Skew-resistant ordering and ranking within groups.

A window function processes each group in a single task. These operators avoid that by either reducing the group
before the shuffle or range-partitioning it, numbering each partition separately and adding partition offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from repocensus.functions.expressions import ColumnOrName, zero_if_null
from repocensus.workspace import materialize

PARTITION_ID_COLUMN = "_slice"


def validate_limit(limit: int) -> int:
    if limit < 0:
        raise ValueError(f"The number of rows to keep can't be negative: {limit}")
    return limit


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Each task shuffles only one candidate per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return latest_df.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle as long as it is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= validate_limit(limit))


def rank_top_n(df: DataFrame, sort_key: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``sort_key``, with a 1-based ``rank`` as the first column."""
    top_df = (
        df.select(sort_key.alias("_key"), struct("*").alias("_row"))
        .orderBy("_key")
        .limit(validate_limit(limit))
    )
    sorted_df = top_df.agg(
        sort_array(collect_list(struct("_key", "_row"))).alias("_top")
    )
    return sorted_df.select(posexplode("_top")).select(
        expr("pos + 1 as rank"), "col._row.*"
    )


def descending_sort_key(count: ColumnOrName) -> Column:
    """Return an integer that reverses the sort order of ``count``, for use in a composite sort key."""
    return bitwise_not(count)


def partition_by_range(
    df: DataFrame, *order_by: str, then: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Split ``df`` into range partitions of roughly equal size and add their ids as ``PARTITION_ID_COLUMN``.

    Partition boundaries are sampled, so the result is materialized to keep them consistent for all consumers.
    Sampling evaluates ``df`` a second time, so put expensive per-row work in ``then``, which runs after partitioning.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        PARTITION_ID_COLUMN, spark_partition_id()
    )
    return materialize(then(partitioned_df) if then else partitioned_df)


def with_sequence_position(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    weight: str | None = None,
    following: Column | None = None,
) -> DataFrame:
    """Add each row's ``position`` within its key: the number of preceding rows, or their total ``weight``.

    If ``following`` is given, also add a column of that name with its first non-null value in the key's later rows.
    Within a key, partition ids must follow ``order_by``, and ``order_by`` must have no ties. Keys must not be null.
    """
    row_weight = col(weight) if weight else lit(1)
    df = partitioned_df.withColumn("_value", lit(0) if following is None else following)

    partition_stats_df = df.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        F.sum(row_weight).alias("_size"),
        min_by("_value", when(isnotnull("_value"), struct(*order_by))).alias("_value"),
    )
    key_window = Window.partitionBy(*keys)
    # Only the few keys that span multiple partitions need an offset or a next value from another partition.
    offsets_df = partition_stats_df.select(
        *keys,
        PARTITION_ID_COLUMN,
        F.sum("_size")
        .over(_preceding_window(key_window, [PARTITION_ID_COLUMN]))
        .alias("_offset"),
        last("_value", ignorenulls=True)
        .over(_following_window(key_window, [PARTITION_ID_COLUMN]))
        .alias("_next"),
    ).filter("_offset is not null or _next is not null")

    partition_window = Window.partitionBy(*keys, PARTITION_ID_COLUMN)
    new_columns = [
        (
            zero_if_null("_offset")
            + zero_if_null(
                F.sum(row_weight).over(_preceding_window(partition_window, order_by))
            )
        ).alias("position")
    ]
    if following is not None:
        next_value = last("_value", ignorenulls=True).over(
            _following_window(partition_window, order_by)
        )
        new_columns.append(coalesce(next_value, "_next").alias("following"))
    return df.join(offsets_df, [*keys, PARTITION_ID_COLUMN], "left").select(
        *partitioned_df.columns, *new_columns
    )


def _preceding_window(
    window: WindowSpec, order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def _following_window(window: WindowSpec, order_by: Sequence[str]) -> WindowSpec:
    """Return a window over the following rows, reversed because Spark recomputes a shrinking frame for every row."""
    return _preceding_window(window, [desc(name) for name in order_by])


def with_global_rank(
    df: DataFrame, sort_key: Column, weight: str | None = None
) -> DataFrame:
    """Add each row's global ``rank``: 1 plus the number, or total ``weight``, of the preceding rows.

    ``sort_key`` must have no ties.
    """
    row_weight = col(weight) if weight else lit(1)
    partitioned_df = partition_by_range(df.withColumn("_key", sort_key), "_key")
    partition_sizes = dict(
        partitioned_df.groupBy(PARTITION_ID_COLUMN).agg(F.sum(row_weight)).collect()
    )
    start_ranks = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    local_offset = zero_if_null(
        F.sum(row_weight).over(
            _preceding_window(Window.partitionBy(PARTITION_ID_COLUMN), ["_key"])
        )
    )
    start_rank = expr(
        f"array({', '.join(map(str, start_ranks))})[{PARTITION_ID_COLUMN}]"
    )
    return partitioned_df.select(*df.columns, (start_rank + local_offset).alias("rank"))
