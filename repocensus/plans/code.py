"""Jobs that compute code metrics from the stored source trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repocensus.operators import catalog, code_metrics
from repocensus.operators.catalog import DEFAULT_LANGUAGE, DEFAULT_LIMIT
from repocensus.operators.code_metrics import DEFAULT_RULES, FileRules
from repocensus.sources.sinks import write_csv, write_json, write_table, write_tables
from repocensus.sources.tables import read_table
from repocensus.workspace import materialize, resolve_output_folder, run_concurrently

__all__ = [
    "approx_complexity_quantiles",
    "code_area_breakdown",
    "collect_summary",
    "complexity_hotspots",
    "file_code_lines",
    "filter_source_files",
    "function_complexity",
    "metric_series",
    "monorepo_package_metrics",
    "repo_avg_complexity",
    "repo_code_lines",
    "repo_metrics",
    "repo_physical_lines",
    "scope_to_path",
    "scoped_repo_metrics",
    "select_repo_files",
]


def _read_repo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_files", spread=True)


def _list_files(files: DataFrame) -> DataFrame:
    return files.select("repo", "path", "size_bytes").distinct()


def read_repos_by_language(
    spark: SparkSession, data_dir: str, language: str
) -> DataFrame:
    return catalog.select_popularity(
        catalog.filter_by_language(
            read_table(spark, data_dir, "repo_catalog"), language
        )
    )


def publish_summary(summary: DataFrame, out_dir: str) -> DataFrame:
    """Write a summary as ``summary.json`` and ``summary.csv``."""
    published = write_json(summary, f"{out_dir}/summary.json")
    write_csv(published, f"{out_dir}/summary.csv")
    return published


def collect_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = DEFAULT_LANGUAGE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Compute code size, mean complexity and dependency count for a language's most-starred repositories.

    Only files in those repositories are analysed. Writes ``summary.csv``, ``summary.json`` and ``unanalysed_files``.
    """
    out_path = resolve_output_folder(spark, out_dir)
    top_repos = catalog.get_most_starred(
        read_repos_by_language(spark, data_dir, language), limit
    )
    files = catalog.filter_by_repos(_read_repo_files(spark, data_dir), top_repos)
    file_metrics = materialize(
        code_metrics.compute_file_metrics(files).drop("manifest")
    )
    summary, _ = run_concurrently(
        spark,
        lambda: publish_summary(
            catalog.get_most_starred(
                code_metrics.with_aggregated_metrics(top_repos, file_metrics), limit
            ),
            out_path,
        ),
        lambda: write_table(
            code_metrics.unanalysed_files(file_metrics), f"{out_path}/unanalysed_files"
        ),
    )
    return summary


def repo_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute code size, mean complexity and dependency count for every repository in the catalog.

    Writes ``repo_metrics`` and ``unanalysed_files``.
    """
    repos = catalog.select_popularity(read_table(spark, data_dir, "repo_catalog"))
    file_metrics = materialize(
        code_metrics.compute_file_metrics(_read_repo_files(spark, data_dir)).drop(
            "manifest"
        )
    )
    metrics, _ = write_tables(
        resolve_output_folder(spark, out_dir),
        repo_metrics=code_metrics.with_aggregated_metrics(repos, file_metrics),
        unanalysed_files=code_metrics.unanalysed_files(file_metrics),
    )
    return metrics


def metric_series(
    spark: SparkSession, data_dir: str, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return lines of code and mean complexity per repository, in long format for a bar chart."""
    repos = read_repos_by_language(spark, data_dir, language).select("repo")
    file_metrics = code_metrics.compute_file_metrics(
        catalog.filter_by_repos(_read_repo_files(spark, data_dir), repos)
    )
    metric_columns = ["lines_of_code", "avg_complexity"]
    return code_metrics.with_aggregated_metrics(
        repos, file_metrics, metrics=metric_columns
    ).unpivot("repo", metric_columns, "metric", "value")


def select_repo_files(
    spark: SparkSession,
    data_dir: str,
    language: str = DEFAULT_LANGUAGE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """List the files in a language's most-starred repositories, without their content."""
    top_repos = catalog.get_most_starred(
        read_repos_by_language(spark, data_dir, language), limit
    )
    return _list_files(
        catalog.filter_by_repos(read_table(spark, data_dir, "repo_files"), top_repos)
    )


def filter_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files eligible for line counting or complexity analysis, with a flag for each."""
    eligibility_flags = {
        "for_lines": DEFAULT_RULES.for_lines(),
        "for_complexity": DEFAULT_RULES.for_complexity(),
    }
    return (
        _list_files(read_table(spark, data_dir, "repo_files"))
        .withColumns(eligibility_flags)
        .filter("for_lines or for_complexity")
    )


def scope_to_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files under each repository's scope path, without their content."""
    files = _list_files(read_table(spark, data_dir, "repo_files"))
    return code_metrics.filter_by_scope(
        files, read_table(spark, data_dir, "repo_scopes")
    )


def file_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source lines of code (SLOC) in each JavaScript file."""
    return code_metrics.count_code_lines_by_file(_read_repo_files(spark, data_dir))


def repo_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source lines of code (SLOC) in each repository that has JavaScript files."""
    rules = FileRules(complexity_extensions=())
    file_metrics = code_metrics.compute_file_metrics(
        _read_repo_files(spark, data_dir).filter(rules.for_lines()), rules=rules
    )
    return code_metrics.aggregate_metrics(file_metrics, ["repo"], ["lines_of_code"])


def repo_physical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physical lines in each repository's JavaScript files, as an inexpensive size metric."""
    return code_metrics.count_physical_lines_by_repo(
        read_table(spark, data_dir, "repo_files")
    )


def function_complexity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the cyclomatic complexity of every JavaScript and TypeScript function.

    Writes ``file_complexities`` and ``unanalysed_files``.
    """
    out_path = resolve_output_folder(spark, out_dir)
    file_complexities = write_table(
        code_metrics.compute_file_complexities(_read_repo_files(spark, data_dir)),
        f"{out_path}/file_complexities",
    )
    write_table(
        code_metrics.unanalysed_files(file_complexities), f"{out_path}/unanalysed_files"
    )
    return code_metrics.explode_functions(file_complexities)


def repo_avg_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the function count and mean complexity for each repository that has source files."""
    file_metrics = code_metrics.compute_file_metrics(
        _read_repo_files(spark, data_dir).filter(DEFAULT_RULES.for_complexity())
    )
    return code_metrics.aggregate_metrics(
        file_metrics, ["repo"], ["functions", "avg_complexity"]
    )


def scoped_repo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics only within each repository's scope path, so that monorepos can be compared fairly."""
    scopes = read_table(spark, data_dir, "repo_scopes")
    file_metrics = code_metrics.compute_scoped_file_metrics(
        _read_repo_files(spark, data_dir), scopes
    )
    repos = read_table(spark, data_dir, "repo_catalog").selectExpr("full_name as repo")
    return code_metrics.with_scoped_metrics(repos, file_metrics, scopes)


def monorepo_package_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-package metrics for every repository."""
    file_paths = read_table(spark, data_dir, "repo_files").select("repo", "path")
    return code_metrics.aggregate_metrics_by_package(
        code_metrics.compute_file_metrics(_read_repo_files(spark, data_dir)), file_paths
    )


def code_area_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each repository's metrics by area: first-party code, vendored libraries, tests and examples."""
    return code_metrics.aggregate_metrics_by_area(
        code_metrics.compute_file_metrics(_read_repo_files(spark, data_dir))
    )


def complexity_hotspots(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the files with the highest complexity in each repository."""
    return code_metrics.find_hotspots(_read_repo_files(spark, data_dir), limit)


def approx_complexity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of function complexity by language, as the mean does not show the distribution."""
    functions = code_metrics.explode_functions(
        code_metrics.compute_file_complexities(_read_repo_files(spark, data_dir))
    )
    return code_metrics.compute_complexity_distribution(
        functions, read_table(spark, data_dir, "repo_catalog")
    )
