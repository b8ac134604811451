"""Join helpers for skewed data, where one hot key, such as a monorepo or a popular library, may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 100


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether ``rows`` is small enough to broadcast. Return False if the session disables broadcast joins."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    [size_bytes] = rows.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small, which Spark would detect only after shuffling the large side."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def join_hot_keys(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions AQE can always split. The columns of ``rows`` come first.

    Spark broadcasts a side that is small enough and otherwise splits skewed partitions, but only if both
    sides come directly from a shuffle. A side that was just grouped by the join key would keep its
    partitioning and silently disable skew handling; also joining on the key's hash gives each side its own shuffle.
    """
    key_hash = f"xxhash64({', '.join(on)}) as _key_hash"
    joined_df = rows.selectExpr("*", key_hash).join(
        other.selectExpr("*", key_hash), ["_key_hash", *on], how
    )
    return joined_df.selectExpr(
        *(
            f"`{name}`"
            for name in dict.fromkeys([*rows.columns, *joined_df.columns[1:]])
        )
    )
