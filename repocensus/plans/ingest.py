"""Jobs that ingest downloaded files into the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repocensus import storage
from repocensus.sources import raw_files
from repocensus.sources.tables import read_table, table_path

__all__ = ["ingest_archives", "ingest_responses"]


def _append_new_files(
    files: DataFrame, data_dir: str, table_name: str, key_column: str
) -> DataFrame:
    spark = files.sparkSession
    path = table_path(data_dir, table_name)
    if storage.exists(spark, path):
        files = files.join(
            read_table(spark, data_dir, table_name).select(key_column),
            key_column,
            "left_anti",
        )
    files.write.parquet(path, mode="append")
    return read_table(spark, data_dir, table_name)


def ingest_responses(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Append search responses from ``<folder>/*.json`` to ``search_pages``, skipping existing IDs."""
    responses = raw_files.read_saved_responses(spark, folder)
    return _append_new_files(responses, data_dir, "search_pages", "response_id").drop(
        "body"
    )


def ingest_archives(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Append archives from ``<folder>/<owner>/<name>/<branch>.zip`` to ``repo_archives``, skipping existing IDs."""
    downloads = raw_files.read_downloaded_archives(spark, folder)
    return _append_new_files(downloads, data_dir, "repo_archives", "archive_id").drop(
        "content"
    )
