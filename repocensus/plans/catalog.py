"""Jobs that query and update the repository catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from repocensus.operators import catalog
from repocensus.operators.catalog import ARCHIVE_HOST, DEFAULT_LANGUAGE, DEFAULT_LIMIT
from repocensus.sources import search_responses
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.sinks import write_tables
from repocensus.sources.tables import read_table
from repocensus.workspace import materialize, resolve_output_folder

__all__ = [
    "archive_url",
    "catalog_upsert",
    "filter_language",
    "project_repo_descriptor",
    "scan_repo_catalog",
    "star_growth",
    "top_repos_by_stars",
]


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_responses.parse_responses(
        read_table(spark, data_dir, "search_pages", spread=True)
    )


def filter_language(
    spark: SparkSession, data_dir: str, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Filter the catalog by language."""
    return catalog.filter_by_language(
        read_table(spark, data_dir, "repo_catalog"), language
    )


def project_repo_descriptor(
    spark: SparkSession, data_dir: str, host: str = ARCHIVE_HOST
) -> DataFrame:
    """Build a download descriptor for each repository."""
    return catalog.build_download_descriptors(
        read_table(spark, data_dir, "repo_catalog"), host=host
    )


def archive_url(
    spark: SparkSession, data_dir: str, host: str = ARCHIVE_HOST
) -> DataFrame:
    """Return the download URL of each repository's default branch."""
    return project_repo_descriptor(spark, data_dir, host).select("name", "download_url")


def top_repos_by_stars(
    spark: SparkSession,
    data_dir: str,
    limit: int = DEFAULT_LIMIT,
    host: str = ARCHIVE_HOST,
) -> DataFrame:
    """Return the most-starred repositories per language, with their download URLs."""
    return catalog.get_top_per_language(
        read_table(spark, data_dir, "repo_catalog"), limit, host
    )


def scan_repo_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all saved search responses and return the valid items as typed rows.

    Writes ``search_items``, and ``quarantine`` with the invalid responses and rejected items.
    """
    parsed_df = materialize(_read_parsed_responses(spark, data_dir))
    items_df, _ = write_tables(
        resolve_output_folder(spark, out_dir),
        search_items=search_responses.get_accepted_items(parsed_df).distinct(),
        quarantine=search_responses.get_rejections(parsed_df),
    )
    return items_df


def star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star growth rate of each repository in the saved search responses."""
    return catalog.star_growth(
        search_responses.get_accepted_items(_read_parsed_responses(spark, data_dir))
    )


def get_catalog_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = """full_name string, html_url string, language string, stargazers_count bigint, forks_count bigint,
                size bigint, updated_at string, default_branch string, fetched_at timestamp"""
    return KeyedTable(spark, f"{out_dir}/catalog", schema, ("full_name",))


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newer search results into a stored copy of the catalog, ignoring stale ones.

    Maintains ``catalog`` and returns it with each row's ``action`` relative to the input catalog.
    """
    original_df = read_table(spark, data_dir, "repo_catalog")
    items_df = search_responses.get_accepted_items(
        _read_parsed_responses(spark, data_dir)
    )
    updates_df = catalog.items_to_catalog(catalog.get_latest_items(items_df))

    target_table = get_catalog_table(spark, resolve_output_folder(spark, out_dir))
    if not target_table.exists():
        target_table.overwrite(original_df.select(updates_df.columns))
    target_table.upsert(updates_df, ["fetched_at"])

    action_sql = "if(first_fetched is null, 'inserted', if(fetched_at > first_fetched, 'updated', 'kept'))"
    joined_df = target_table.read().join(
        original_df.selectExpr("full_name", "fetched_at as first_fetched"),
        "full_name",
        "left",
    )
    return joined_df.withColumn("action", expr(action_sql)).drop("first_fetched")
