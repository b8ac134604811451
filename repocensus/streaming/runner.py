"""Helpers for running streaming queries that write to stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from repocensus.sources.sinks import write_table

# Late records are always accepted, so state is never evicted. RocksDB lets it grow beyond executor memory.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger interval, e.g. '1 minute'; None stops once caught up."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies the session config when it starts."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each shuffle partition opens its own state stores, and AQE can't coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(
    df: DataFrame,
    batch_func: Callable[[DataFrame, int], object],
    table_path: str,
    trigger: Pace,
) -> None:
    """Call ``batch_func`` on each micro-batch of new or updated rows, storing the checkpoint next to the table."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(batch_func)
        .trigger(**trigger_options)
    )
    with _START_LOCK, _use_state_store_defaults(df.sparkSession):
        query = writer.start(checkpointLocation=f"{table_path}_progress")
    query.awaitTermination()


def quarantine(rejected_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write rejected rows to a quarantine directory next to the table. A replayed batch overwrites its partition."""
    write_table(rejected_df, f"{table_path}_quarantine/batch={batch_id}")
