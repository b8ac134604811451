"""Jobs that analyse the dependencies declared in package manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.operators import libraries, manifests, registry
from repocensus.operators.code_metrics import DEFAULT_RULES
from repocensus.sources.sinks import write_tables
from repocensus.sources.tables import read_table
from repocensus.workspace import materialize, resolve_output_folder

__all__ = [
    "dependency_bundles",
    "dependency_freshness",
    "filter_manifests",
    "library_usage",
    "manifest_dependencies",
    "manifest_dependency_count",
    "native_api_adoption",
    "package_popularity",
    "repo_dependency_count",
    "repo_dev_dependency_count",
    "resolve_version_ranges",
]


def read_parsed_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.parse_manifests(read_table(spark, data_dir, "repo_files"))


def _read_declared_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.extract_declared_dependencies(
        read_parsed_manifests(spark, data_dir)
    )


def filter_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the package manifests of all repositories, without their content."""
    return (
        manifests.filter_manifest_files(read_table(spark, data_dir, "repo_files"))
        .drop("content")
        .distinct()
    )


def manifest_dependency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest's validity flag and its runtime and development dependency counts."""
    return manifests.with_dependency_counts(read_parsed_manifests(spark, data_dir))


def repo_dependency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runtime dependencies per repository, without deduplicating packages across manifests."""
    return (
        manifest_dependency_count(spark, data_dir)
        .groupBy("repo")
        .agg(F.sum("dependencies").alias("dependencies"))
    )


def repo_dev_dependency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count development dependencies per repository, without deduplicating packages across manifests."""
    total = F.sum("dev_dependencies").alias("dev_dependencies")
    return manifest_dependency_count(spark, data_dir).groupBy("repo").agg(total)


def manifest_dependencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the runtime and development dependencies from all valid manifests.

    Writes ``dependencies`` and ``invalid_manifests``.
    """
    parsed_manifests = materialize(read_parsed_manifests(spark, data_dir))
    dependencies, _ = write_tables(
        resolve_output_folder(spark, out_dir),
        dependencies=manifests.extract_declared_dependencies(parsed_manifests),
        invalid_manifests=manifests.invalid_manifests(parsed_manifests),
    )
    return dependencies


def resolve_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each declared version range to the release it would install, or null if it cannot be resolved."""
    return registry.resolve_versions(
        _read_declared_dependencies(spark, data_dir),
        read_table(spark, data_dir, "package_versions"),
    )


def dependency_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how up to date each repository's dependencies are."""
    return registry.compute_freshness(
        resolve_version_ranges(spark, data_dir),
        read_table(spark, data_dir, "package_versions"),
    )


def package_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank packages by the repositories that depend on them directly, and include any native replacement."""
    return libraries.rank_packages(
        _read_declared_dependencies(spark, data_dir),
        read_table(spark, data_dir, "repo_catalog"),
        read_table(spark, data_dir, "native_replacements"),
    )


def dependency_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three packages that are declared together."""
    return libraries.find_frequent_itemsets(
        _read_declared_dependencies(spark, data_dir)
    )


def library_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the packages imported by each repository's analysed source files with its declared dependencies."""
    source_files = read_table(spark, data_dir, "repo_files", spread=True).filter(
        DEFAULT_RULES.for_complexity()
    )
    return libraries.classify_package_usage(
        source_files, _read_declared_dependencies(spark, data_dir)
    )


def native_api_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute native API adoption per repository and replaceable library, based on call counts."""
    return libraries.compute_native_adoption(
        read_table(spark, data_dir, "repo_files", spread=True),
        _read_declared_dependencies(spark, data_dir),
        read_table(spark, data_dir, "native_replacements"),
    )
