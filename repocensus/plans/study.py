"""Jobs that study how dependency count relates to advisory exposure, code size and complexity."""

from __future__ import annotations

from dataclasses import asdict
from urllib.parse import quote

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from repocensus import storage
from repocensus.functions.times import timestamp_literal
from repocensus.operators import (
    audits,
    catalog,
    code_metrics,
    installs,
    manifests,
    models,
    registry,
    statistics,
    vulnerability_report,
)
from repocensus.operators.catalog import DEFAULT_LANGUAGE
from repocensus.operators.ordering import with_global_rank
from repocensus.operators.vulnerability_report import DEFAULT_TOP_N
from repocensus.plans.code import read_repos_by_language
from repocensus.plans.security import load_tainted_releases
from repocensus.sources import bundles
from repocensus.sources.sinks import read_json, write_json, write_table
from repocensus.sources.tables import read_table
from repocensus.workspace import materialize, resolve_output_folder, run_concurrently

__all__ = [
    "complexity_regression",
    "dependency_exposure",
    "exposure_classifier",
    "exposure_trend_exceptions",
    "metric_correlations",
    "popularity_maturity_exposure",
    "repo_profile_clusters",
    "size_complexity_profile",
    "study_dataset",
    "study_report",
]

DATASET_NAME = "dependencies_cve"
DATASET_SCHEMA = """
    repo string, stars bigint, forks bigint, dependencies bigint, dev_dependencies bigint, vulnerable_deps bigint,
    cves array<string>, path_usado string, size_kb bigint, lines_of_code bigint, avg_complexity double"""


def _read_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_records")


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return audits.get_current_state(_read_audit_records(spark, data_dir), columns)


def _create_single_row_df(spark: SparkSession, figures: dict) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        [lit(value).alias(name) for name, value in figures.items()]
    )


def study_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Build the study dataset of in-scope metrics and advisories for each repository in the given language.

    Scans the source trees once. Writes ``dependencies_cve.json``, ``unresolved_dependencies`` and
    ``unanalysed_files``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    repos = read_repos_by_language(spark, data_dir, language)
    scopes = read_table(spark, data_dir, "repo_scopes")

    def scan_source_trees() -> tuple[DataFrame, DataFrame]:
        files = catalog.filter_by_repos(
            read_table(spark, data_dir, "repo_files", spread=True), repos
        )
        file_metrics = materialize(
            code_metrics.compute_scoped_file_metrics(files, scopes)
        )
        declared = manifests.extract_declared_dependencies(
            code_metrics.get_valid_manifests(file_metrics)
        )
        resolved = registry.resolve_versions(
            declared, read_table(spark, data_dir, "package_versions")
        )
        return file_metrics, materialize(resolved)

    (file_metrics, resolved), tainted = run_concurrently(
        spark,
        scan_source_trees,
        lambda: load_tainted_releases(spark, data_dir, "package"),
    )
    direct = registry.get_direct_releases(resolved, "repo", "kind")
    exposures = installs.find_exposures(
        direct, tainted, read_table(spark, data_dir, "advisories")
    )
    dataset = installs.with_vulnerabilities(
        code_metrics.with_scoped_metrics(repos, file_metrics, scopes), exposures
    )
    written, *_ = run_concurrently(
        spark,
        lambda: write_json(
            dataset.to(StructType.fromDDL(DATASET_SCHEMA)),
            f"{output_path}/{DATASET_NAME}.json",
        ),
        lambda: write_table(
            registry.filter_unresolved(resolved),
            f"{output_path}/unresolved_dependencies",
        ),
        lambda: write_table(
            code_metrics.unanalysed_files(file_metrics),
            f"{output_path}/unanalysed_files",
        ),
    )
    return written


def study_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = DEFAULT_LANGUAGE,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Run the study end to end: write the dataset to ``results``, then build the ``report`` bundle from it.

    A run interrupted after the first stage resumes from the saved dataset; after a complete run, both stages rerun.
    Returns each repository's summary and rank, based on the exported tables.
    """
    output_path = resolve_output_folder(spark, out_dir)
    dataset_path = f"{output_path}/results/{DATASET_NAME}.json"
    # The marker files are stored in the dataset directory, so overwriting the dataset clears both.
    collected_marker = f"{dataset_path}/_COLLECTED-{quote(language, safe='')}"
    reported_marker = f"{dataset_path}/_REPORTED"
    if not storage.exists(spark, collected_marker) or storage.exists(
        spark, reported_marker
    ):
        study_dataset(spark, data_dir, f"{output_path}/results", language)
        storage.touch(spark, collected_marker)

    sources = {DATASET_NAME: read_json(spark, dataset_path, DATASET_SCHEMA)}
    derived = vulnerability_report.derive_tables(sources, top_n)
    bundles.write_bundle(sources, derived, f"{output_path}/report")
    storage.touch(spark, reported_marker)

    summary, repo_cves = (
        spark.read.schema(derived[name].schema).parquet(
            bundles.table_location(f"{output_path}/report", name)
        )
        for name in ("vuln_by_repo", "cves_exploded")
    )
    ranked = with_global_rank(summary, vulnerability_report.summary_sort_key())
    cve_row_counts = repo_cves.groupBy("repo").agg(count("*").alias("cve_rows"))
    return ranked.withColumn("in_top", col("rank") <= top_n).join(
        cve_row_counts, "repo"
    )


def dependency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure to known advisories by repository dependency count."""
    return statistics.aggregate_exposure_by_dependencies(
        _current(spark, data_dir, "dependencies", "ids")
    )


def size_complexity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum complexity, lines, size and dependencies per repository across all its audits."""
    return statistics.sum_metrics_by_repo(
        audits.clean_records(
            _read_audit_records(spark, data_dir), statistics.SUMMED_METRICS
        )
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between popularity, dependencies, vulnerabilities and code metrics across repositories."""
    return statistics.compute_correlations(
        _current(spark, data_dir, *audits.CLEAN_COLUMNS)
    )


def popularity_maturity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advisory exposure by repository popularity and age, with subtotals."""
    repos = read_table(spark, data_dir, "repo_catalog")
    return statistics.aggregate_exposure_by_popularity_and_age(
        _current(spark, data_dir, "stars", "dependencies", "ids"), repos
    )


def exposure_trend_exceptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find outlier repositories with far more or far fewer advisories than their dependency count predicts.

    Writes the fitted trend line to ``trend.json``.
    """
    current_state = _current(spark, data_dir, "dependencies", "ids")
    observations = materialize(
        current_state.select("repo", "dependencies", "advisories").filter(
            "dependencies is not null"
        )
    )
    trend = models.fit_trend(observations)
    write_json(
        _create_single_row_df(spark, asdict(trend)),
        f"{resolve_output_folder(spark, out_dir)}/trend.json",
    )
    return models.compare_to_trend(observations, trend)


def complexity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress code complexity on dependency count, controlling for repository size."""
    fit = models.fit_complexity_model(
        _current(spark, data_dir, *models.REGRESSORS, "avg_complexity")
    )
    fit_summary = _create_single_row_df(
        spark, {**fit.coefficients, "n": fit.repos, "r_squared": fit.r_squared}
    )
    terms = ", ".join(f"'{term}', double({term})" for term in fit.coefficients)
    return fit_summary.selectExpr(
        f"stack({len(fit.coefficients)}, {terms}) as (term, coefficient)",
        "bigint(n) as n",
        "double(r_squared) as r_squared",
    )


def exposure_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: str = "2024-07-01",
) -> DataFrame:
    """Train an exposure classifier on audits before the cutoff and score the remaining audits.

    Writes ``model``, the saved model's ``scores``, and evaluation metrics in ``quality.json``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    cleaned_audits = audits.clean_records(_read_audit_records(spark, data_dir))
    audits_with_age = statistics.with_age(
        cleaned_audits, read_table(spark, data_dir, "repo_catalog")
    )
    examples = materialize(models.build_exposure_examples(audits_with_age))
    is_train = col("audited_at") < timestamp_literal(cut_off)

    models.fit_exposure_model(examples.filter(is_train)).write().overwrite().save(
        f"{output_path}/model"
    )
    model = LogisticRegressionModel.load(f"{output_path}/model")
    scores = write_table(
        models.score_exposure(model, examples.filter(~is_train)),
        f"{output_path}/scores",
    )
    write_json(
        _create_single_row_df(spark, asdict(models.evaluate_predictions(scores))),
        f"{output_path}/quality.json",
    )
    return scores


def repo_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster repositories by popularity, size, dependencies and complexity for peer comparison.

    Writes each cluster's size and centroid to ``clusters.json``.
    """
    features = models.build_profile_features(
        _current(spark, data_dir, *models.PROFILE_FEATURES)
    )
    assignments = models.assign_clusters(features, clusters)
    centroids = write_json(
        models.compute_centroids(assignments),
        f"{resolve_output_folder(spark, out_dir)}/clusters.json",
    )
    return models.compute_centroid_distances(assignments, centroids)
