"""Working folders and intermediate tables in the cluster's shared checkpoint folder.

Each application writes its files under ``repocensus-<application id>``.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from repocensus import storage

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CONCURRENT_STEPS = 4


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="repocensus-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/repocensus-{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output folder: ``out_dir`` if provided, otherwise a new working folder."""
    folder = str(out_dir).rstrip("/") if out_dir else new_folder_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so that the result survives executor loss.

    Besides truncating the lineage, this gives the planner accurate size statistics and enables column
    pruning downstream. The table is removed when the application ends.
    """
    path = new_folder_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    storage.remove_at_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return df, observation.get


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to use executor cores that would otherwise be idle."""
    with ThreadPoolExecutor(_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Unlike ``materialize``, this leaves no files behind."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
