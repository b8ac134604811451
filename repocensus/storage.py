"""File utilities built on the Hadoop FileSystem API, for any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on remote storage such as HDFS or S3."""
    file_system, hadoop_path = _resolve_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the paths matching a glob pattern, recursing into directories."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching ``pattern`` in descending order."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return (
        matches[index].getPath().toString() for index in reversed(range(len(matches)))
    )


def remove(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a directory created by this application."""
    file_system, hadoop_path = _resolve_path(spark, own_path)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, own_path: str) -> None:
    """Register a directory that this application has just created for deletion on exit."""
    file_system, hadoop_path = _resolve_path(spark, own_path)
    file_system.deleteOnExit(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path).close()
