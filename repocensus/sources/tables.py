"""Schemas and readers for the input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from repocensus import storage

SCHEMAS = {
    "repo_catalog": """
        repo_id bigint, full_name string, html_url string, language string, stargazers_count bigint,
        forks_count bigint, size bigint, updated_at string, default_branch string, created_at timestamp,
        fetched_at timestamp""",
    "search_pages": "response_id bigint, fetched_at timestamp, http_status int, body string",
    "repo_files": "repo string, path string, size_bytes bigint, content string",
    "repo_archives": "archive_id bigint, repo string, branch string, fetched_at timestamp, content binary",
    "repo_scopes": "repo string, path_usado string",
    "result_files": "file_id bigint, folder string, file_name string, modified_at timestamp, content binary",
    "audit_records": """
        record_id bigint, repo string, audited_at timestamp, received_at timestamp, stars bigint, forks bigint,
        dependencies string, dev_dependencies string, vulnerable_deps string, cves string,
        cves_array array<string>, path_usado string, size_kb bigint, lines_of_code bigint,
        avg_complexity double""",
    "advisories": """
        advisory_id string, package string, introduced string, fixed string, severity string,
        aliases array<string>, published_at timestamp""",
    "advisory_updates": """
        update_id bigint, advisory_id string, modified_at timestamp, received_at timestamp, withdrawn boolean,
        severity string, affected array<struct<package: string, introduced: string, fixed: string>>""",
    "package_versions": "package string, version string, published_at timestamp",
    "package_edges": "package string, version string, dep_package string, dep_version string",
    "native_replacements": "package string, native_api string",
}

# With less than one full Parquet row group per core, a scan leaves cores idle regardless of how it is split.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the named table from ``data_dir``; see ``read_path``."""
    return read_path(spark, table_path(data_dir, name), name, spread=spread)


def read_path(
    spark: SparkSession, path: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the named table.

    Set ``spread`` when per-row processing is expensive. A table too small to use all cores is then repartitioned
    across them, after any filters; a large table is never shuffled.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return spread_if_small(df, path) if spread else df


def spread_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, across all cores if it is too small for the scan to use them all."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < cores
        and storage.size_in_bytes(spark, path) < cores * _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if is_small else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read the named table as a stream that picks up new Parquet files in its directory.

    A micro-batch often has fewer files than there are cores; ``spread`` repartitions it across all cores.
    """
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    stream_df = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    return (
        stream_df.repartition(spark.sparkContext.defaultParallelism)
        if spread
        else stream_df
    )
