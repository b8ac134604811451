"""Readers that load downloaded files and reports using the schemas of the corresponding input tables.

Spark's file listing skips empty files and names that start with '.' or '_'. A file's ID is a hash of its path
and modification time, so it is stable across runs and changes when the file is downloaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    substr,
    substring_index,
    try_validate_utf8,
    xxhash64,
)

from repocensus import storage


def _resolve_folders(spark: SparkSession, pattern: str) -> list[str]:
    if paths := list(storage.glob_descending(spark, str(pattern))):
        return paths
    raise FileNotFoundError(f"Nothing found at {pattern}")


def _read_files(spark: SparkSession, folders: list[str], **options: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        list(map(storage.literal, folders)), **options
    )
    return files_df.withColumn("id", xxhash64("path", "modificationTime"))


def read_results_folders(spark: SparkSession, folder_pattern: str) -> DataFrame:
    """Read the top-level files of a results folder, or of each folder matching a glob, as ``result_files``."""
    return _read_files(spark, _resolve_folders(spark, folder_pattern)).select(
        col("id").alias("file_id"),
        regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read search responses from ``<folder>/*.json`` as ``search_pages``."""
    return _read_files(
        spark, _resolve_folders(spark, folder), pathGlobFilter="*.json"
    ).select(
        col("id").alias("response_id"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def read_downloaded_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<owner>/<name>/<branch>.zip`` files as ``repo_archives``. Branch names may contain '/'."""
    [root] = _resolve_folders(spark, storage.literal(str(folder)))
    files_df = _read_files(
        spark, [root], pathGlobFilter="*.zip", recursiveFileLookup="true"
    )
    relative_path = substr("path", lit(len(root) + 1))
    path_pattern = r"\A/?([^/]+/[^/]+)/(.+)\.zip\z"
    return files_df.filter(relative_path.rlike(path_pattern)).select(
        col("id").alias("archive_id"),
        regexp_extract(relative_path, path_pattern, 1).alias("repo"),
        regexp_extract(relative_path, path_pattern, 2).alias("branch"),
        col("modificationTime").alias("fetched_at"),
        "content",
    )
