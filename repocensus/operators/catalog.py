"""Filter, describe and rank the repositories in the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    lower,
    struct,
    try_divide,
    try_subtract,
)

from repocensus.functions.text import equals_ignoring_case
from repocensus.functions.times import days_between
from repocensus.operators.ordering import validate_limit, latest, top_n_per_group
from repocensus.operators.skew import broadcast_if_small, join_hot_keys

DEFAULT_LANGUAGE = "javascript"
DEFAULT_LIMIT = 5
ARCHIVE_HOST = "https://codeload.github.com"
DEFAULT_BRANCH = "main"
ITEM_ORDER = ("fetched_at", "response_id", "position")

# Maximum number of repository names to push down as a scan filter.
MAX_PUSHED_NAMES = 1_000


def filter_by_language(repos: DataFrame, language: str) -> DataFrame:
    """Filter repositories by language, ignoring case."""
    return repos.filter(equals_ignoring_case("language", language))


def get_most_starred(repos: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``stars``, breaking ties by ascending ``repo``."""
    return repos.orderBy(desc("stars"), "repo").limit(validate_limit(limit))


def select_popularity(catalog: DataFrame) -> DataFrame:
    """Select the catalog columns used in the repository summary."""
    return catalog.selectExpr(
        "full_name as repo",
        "stargazers_count as stars",
        "forks_count as forks",
        "size as size_kb",
    )


def archive_url(name: Column, branch: Column, host: str = ARCHIVE_HOST) -> Column:
    """Build the ZIP download URL for a repository branch."""
    return concat(
        lit(f"{host}/"),
        name,
        lit("/zip/refs/heads/"),
        coalesce(branch, lit(DEFAULT_BRANCH)),
    )


def build_download_descriptors(
    catalog: DataFrame, *keep: str, host: str = ARCHIVE_HOST
) -> DataFrame:
    """Select each repository's download metadata, along with the ``keep`` columns."""
    return catalog.select(
        *keep,
        col("full_name").alias("name"),
        col("html_url").alias("url"),
        col("stargazers_count").alias("stars"),
        col("forks_count").alias("forks"),
        col("size").alias("size_kb"),
        "updated_at",
        archive_url(col("full_name"), col("default_branch"), host).alias(
            "download_url"
        ),
    )


def get_top_per_language(
    catalog: DataFrame, limit: int, host: str = ARCHIVE_HOST
) -> DataFrame:
    """Return download descriptors for the most-starred repositories in each language."""
    with_language = catalog.filter("language is not null").withColumn(
        "language", lower("language")
    )
    top_repos = top_n_per_group(
        with_language, ["language"], [desc("stargazers_count"), "full_name"], limit
    )
    return build_download_descriptors(top_repos, "language", "rank", host=host)


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest search result for each repository."""
    return latest(items, ["name"], ITEM_ORDER)


def star_growth(items: DataFrame) -> DataFrame:
    """Compute the stars each repository gained between its earliest and latest search results."""
    snapshot = struct(*ITEM_ORDER, "stars")
    first_and_last = items.groupBy("name").agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
    )
    stars_gained = try_subtract("last.stars", "first.stars")
    return first_and_last.select(
        "name",
        col("first.fetched_at").alias("first_seen_at"),
        col("last.fetched_at").alias("last_seen_at"),
        "last.stars",
        stars_gained.alias("stars_gained"),
        try_divide(
            stars_gained, days_between("first.fetched_at", "last.fetched_at")
        ).alias("stars_per_day"),
    )


def items_to_catalog(items: DataFrame) -> DataFrame:
    """Map search items to the catalog schema."""
    return items.selectExpr(
        "name as full_name",
        "url as html_url",
        "language",
        "stars as stargazers_count",
        "forks as forks_count",
        "size_kb as size",
        "updated_at",
        "default_branch",
        "fetched_at",
    )


def filter_by_repos(df: DataFrame, repos: DataFrame) -> DataFrame:
    """Filter rows to the given repositories so that no others are analysed.

    A short list of names is pushed down to the scan to skip whole row groups; longer lists use a semi join.
    """
    repo_names = repos.select("repo")
    collected_names = [row.repo for row in repo_names.take(MAX_PUSHED_NAMES + 1)]
    if len(collected_names) <= MAX_PUSHED_NAMES:
        return df.filter(col("repo").isin(collected_names))
    return join_hot_keys(df, broadcast_if_small(repo_names), ["repo"], "left_semi")
