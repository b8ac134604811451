"""Resolve declared dependencies against the package registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct, when

from repocensus.functions import versions
from repocensus.functions.times import days_between
from repocensus.operators.ordering import with_sequence_position, partition_by_range
from repocensus.operators.skew import join_hot_keys

RELEASE_KEYS = ("package", "version")


def filter_plain_releases(releases_df: DataFrame) -> DataFrame:
    """Filter to releases with a plain version and add its numeric components as ``numbers``."""
    return releases_df.filter(versions.is_plain_version("version")).withColumn(
        "numbers", versions.version_numbers("version")
    )


def explode_release_lines(releases_df: DataFrame) -> DataFrame:
    """Explode the output of ``filter_plain_releases`` to one row per release and release ``line``."""
    return filter_plain_releases(releases_df).withColumn(
        "line", explode(versions.release_lines("version"))
    )


def resolve_versions(declared_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the ``version`` that each declaration would install, or null if it can't be resolved.

    Every supported range resolves to the highest release of one line, such as '1' or '1.2'. Precomputing these
    means a declaration joins to at most one row instead of every release of its package.
    """
    max_versions_df = (
        explode_release_lines(registry_df)
        .groupBy("package", "line")
        .agg(F.max("numbers").alias("highest"))
    )
    spec = col("spec")
    minimum = col("minimum")
    candidate = col("highest")
    constraints_df = declared_df.withColumns(
        {"line": versions.spec_line(spec), "minimum": versions.spec_minimum(spec)}
    )
    version = when(versions.is_plain_version(spec), spec).when(
        minimum.isNull() | (candidate >= minimum), versions.version_text(candidate)
    )
    joined_df = join_hot_keys(
        constraints_df, max_versions_df, ["package", "line"], "left"
    )
    return joined_df.select(*declared_df.columns, version.alias("version"))


def filter_unresolved(resolved_df: DataFrame) -> DataFrame:
    """Return the unresolved declarations, which couldn't be checked and so are not known to be safe."""
    return resolved_df.filter("version is null").drop("version")


def get_direct_releases(resolved_df: DataFrame, *group_by: str) -> DataFrame:
    """Return the distinct releases that each group of declarations installs directly."""
    return (
        resolved_df.filter("version is not null")
        .select(*group_by, *RELEASE_KEYS)
        .distinct()
    )


def compute_freshness(resolved_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute how far each repository's direct dependencies found in the registry lag behind their latest versions."""
    releases_df = partition_by_range(
        filter_plain_releases(registry_df), "package", "numbers"
    )
    latest_df = releases_df.groupBy("package").agg(
        count("*").alias("listed"),
        F.max(struct("numbers", "published_at")).alias("newest"),
    )
    lag_days = days_between("published_at", "newest.published_at")
    release_lag_df = join_hot_keys(
        with_sequence_position(releases_df, ["package"], ["numbers"]),
        latest_df,
        ["package"],
    ).select(
        *RELEASE_KEYS,
        expr("listed - 1 - position as behind"),
        expr("numbers[0] < newest.numbers[0] as major_behind"),
        when(lag_days < 0, 0.0).otherwise(lag_days).alias("lag_days"),
    )
    return (
        join_hot_keys(
            get_direct_releases(resolved_df, "repo"), release_lag_df, RELEASE_KEYS
        )
        .groupBy("repo")
        .agg(
            expr("count(*) as releases"),
            expr("count_if(behind > 0) as outdated"),
            expr("count_if(major_behind) as major_behind"),
            expr("avg(behind) as mean_releases_behind"),
            expr("avg(lag_days) as mean_lag_days"),
        )
    )
