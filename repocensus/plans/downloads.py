"""Jobs that process downloaded archives and incrementally update stored tables from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, percentile_approx

from repocensus.functions.paths import MANIFEST_NAME, is_manifest
from repocensus.functions.source_code import SCAN_DDL
from repocensus.operators import catalog, code_metrics, manifests, migration
from repocensus.operators.catalog import DEFAULT_LANGUAGE, DEFAULT_LIMIT
from repocensus.operators.code_metrics import DEFAULT_RULES, SUMMARY_METRICS
from repocensus.operators.skew import join_hot_keys
from repocensus.plans.code import publish_summary
from repocensus.sources import archives, search_responses
from repocensus.sources.archives import ARCHIVE_ORDER, ARCHIVE_TREE_KEYS
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.sinks import write_table
from repocensus.sources.tables import read_path, read_table, table_path
from repocensus.workspace import materialize, resolve_output_folder

__all__ = [
    "collect_summary_from_downloads",
    "dependency_changes",
    "measure_archives",
    "measure_archives_resumable",
    "native_migration_effect",
    "scan_archives",
    "source_tree_merge",
    "summary_incremental_refresh",
]


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_archives", spread=True)


def _read_archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_archives").select("repo", *ARCHIVE_ORDER)


def create_metrics_reader(downloads: DataFrame) -> archives.ArchiveReader:
    """Create an archive reader that computes per-file metrics."""
    scan_column = archives.ComputedColumn(
        "scan", f"struct<{SCAN_DDL}>", DEFAULT_RULES.scan_batch
    )
    compute_metrics = partial(code_metrics.measure_scanned, tree=ARCHIVE_TREE_KEYS)
    return archives.ArchiveReader(
        downloads, compute_metrics, DEFAULT_RULES.suffixes(), added=(scan_column,)
    )


def aggregate_archive_metrics(
    read_result: archives.ArchiveReadResult, metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Aggregate file metrics for each selected archive."""
    return code_metrics.with_aggregated_metrics(
        read_result.chosen, read_result.files, ["archive_id"], metrics
    )


def scan_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all archives into a table of files, emitting one 'unreadable' row per corrupt archive.

    Writes ``archive_files``, which also includes file contents and the error for each corrupt archive.
    """
    extracted_files = archives.unpack(_read_archives(spark, data_dir))
    return write_table(
        extracted_files, f"{resolve_output_folder(spark, out_dir)}/archive_files"
    ).drop("content", "problem")


def collect_summary_from_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = DEFAULT_LANGUAGE,
    limit: int = DEFAULT_LIMIT,
    responses_path: str | None = None,
    archives_path: str | None = None,
) -> DataFrame:
    """Summarize a language's most-starred repositories using only saved search responses and archives.

    Repositories without a readable archive are included with null metrics. ``responses_path`` and ``archives_path``
    override the tables in ``data_dir``. Writes ``summary.csv``, ``summary.json`` and ``checked_archives``, which
    lists the archives that were opened and the error for each unreadable one.
    """
    out_path = resolve_output_folder(spark, out_dir)
    responses = read_path(
        spark,
        responses_path or table_path(data_dir, "search_pages"),
        "search_pages",
        spread=True,
    )
    downloads = read_path(
        spark, archives_path or table_path(data_dir, "repo_archives"), "repo_archives"
    )

    latest_items = catalog.get_latest_items(
        search_responses.get_accepted_items(search_responses.parse_responses(responses))
    )
    candidates = catalog.filter_by_language(latest_items, language).selectExpr(
        "name as repo", "stars", "forks", "size_kb"
    )
    top_repos = materialize(catalog.get_most_starred(candidates, limit))

    downloads = catalog.filter_by_repos(downloads, top_repos)
    read_result = create_metrics_reader(downloads).read_newest(
        downloads.select("repo", *ARCHIVE_ORDER)
    )
    write_table(read_result.tried, f"{out_path}/checked_archives")
    summary = top_repos.join(
        aggregate_archive_metrics(read_result), "repo", "left"
    ).select(*top_repos.columns, *SUMMARY_METRICS, "archive_id")
    return publish_summary(catalog.get_most_starred(summary, limit), out_path)


def get_archive_metrics_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = """archive_id bigint, repo string, status string, files bigint, lines_of_code bigint,
                avg_complexity double, dependencies bigint, problem string"""
    return KeyedTable(spark, f"{out_dir}/archive_metrics", schema, ("archive_id",))


def _measure_all_archives(downloads: DataFrame, listing: DataFrame) -> DataFrame:
    read_result = create_metrics_reader(downloads).read_all(listing)
    metrics = aggregate_archive_metrics(read_result, ("files", *SUMMARY_METRICS))
    metrics = metrics.unionByName(
        read_result.tried.filter("problem is not null"), allowMissingColumns=True
    )
    return metrics.withColumn("status", expr("if(problem is null, 'ok', 'unreadable')"))


def measure_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 16,
    stop_after: int | None = None,
) -> DataFrame:
    """Compute metrics for unprocessed archives in up to ``steps`` batches by ID range, committing after each batch.

    Rerun the job to resume after a failure or after stopping at ``stop_after`` batches. Upserts into
    ``archive_metrics``, where each unreadable archive is recorded with its error.
    """
    downloads = _read_archives(spark, data_dir)
    metrics_table = get_archive_metrics_table(
        spark, resolve_output_folder(spark, out_dir)
    )
    pending = _read_archive_listing(spark, data_dir)
    if metrics_table.exists():
        pending = materialize(
            pending.join(metrics_table.read(), "archive_id", "left_anti")
        )

    quantiles = pending.agg(
        percentile_approx("archive_id", [step / steps for step in range(steps)])
    ).first()[0]
    # The first and last ranges are open-ended, so every ID is covered even though the quantiles are approximate.
    bounds = [None, *sorted(set(quantiles))[1:], None] if quantiles else []
    for low, high in islice(pairwise(bounds), stop_after):
        batch_filter = lit(True) if low is None else col("archive_id") >= low
        batch_filter &= lit(True) if high is None else col("archive_id") < high
        metrics_table.replace(
            _measure_all_archives(
                downloads.filter(batch_filter), pending.filter(batch_filter)
            )
        )
    return metrics_table.read().drop("problem")


def measure_archives_resumable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 6
) -> DataFrame:
    """Simulate a restart of ``measure_archives`` by stopping after half of the ``steps`` and then resuming."""
    out_path = resolve_output_folder(spark, out_dir)
    measure_archives(spark, data_dir, out_path, steps, stop_after=steps // 2)
    return measure_archives(spark, data_dir, out_path, steps - steps // 2)


def get_trees_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of source files, keyed by repository.

    A tree loaded from an archive has an extra marker row with a null path that identifies the archive.
    """
    schema = "repo string, path string, size_bytes bigint, content string, archive_id bigint, fetched_at timestamp"
    return KeyedTable(spark, f"{out_dir}/source_trees", schema, ("repo",))


def source_tree_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest readable archives into a stored copy of the source trees.

    Maintains ``source_trees``, writing only the replaced trees, and returns the file-level changes from this run.
    """
    trees_table = get_trees_table(spark, resolve_output_folder(spark, out_dir))
    if not trees_table.exists():
        trees_table.overwrite(
            read_table(spark, data_dir, "repo_files").dropDuplicates(["repo", "path"])
        )
    before = trees_table.read().filter("path is not null")

    reader = archives.ArchiveReader(
        _read_archives(spark, data_dir), digest=lambda files: files
    )
    _, selected_archives, files = reader.read_newest(
        trees_table.newer_than_stored(
            _read_archive_listing(spark, data_dir), ARCHIVE_ORDER
        )
    )
    after = before.limit(0)
    if not selected_archives.isEmpty():
        upserted_rows = trees_table.replace(
            files.drop("archive_id").unionByName(
                selected_archives, allowMissingColumns=True
            )
        )
        after = upserted_rows.filter("path is not null")
    return migration.diff_files(before, after, selected_archives)


def get_summary_table(
    spark: SparkSession, out_dir: str, name: str = "summary"
) -> KeyedTable:
    schema = """repo string, stars bigint, forks bigint, size_kb bigint, lines_of_code bigint, avg_complexity double,
                dependencies bigint, archive_id bigint, fetched_at timestamp"""
    return KeyedTable(spark, f"{out_dir}/{name}", schema, ("repo",))


def _sync_with_catalog(
    summary_table: KeyedTable, repos: DataFrame, files: DataFrame
) -> None:
    """Sync the summary's rows and popularity columns with the catalog, computing metrics only for new repositories."""
    stored_summary = summary_table.read()
    is_initial_load = not summary_table.exists()
    new_repos = (
        repos if is_initial_load else repos.join(stored_summary, "repo", "left_anti")
    )
    if is_initial_load or not new_repos.isEmpty():
        file_metrics = code_metrics.compute_file_metrics(
            catalog.filter_by_repos(files, new_repos)
        )
        summary_table.replace(
            code_metrics.with_aggregated_metrics(new_repos, file_metrics)
        )
    stale_repos = stored_summary.select(repos.columns).subtract(repos).select("repo")
    if not is_initial_load and not stale_repos.isEmpty():
        metrics = stored_summary.drop(*repos.drop("repo").columns).join(
            stale_repos, "repo", "left_semi"
        )
        summary_table.replace(repos.join(metrics, "repo"), deleting=stale_repos)


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored metrics only for repositories that are new or have a newer archive.

    Maintains ``summary``, with one row per repository currently in the catalog. Metrics for a new repository are
    initialized from its stored source tree.
    """
    summary_table = get_summary_table(spark, resolve_output_folder(spark, out_dir))
    repos = catalog.select_popularity(read_table(spark, data_dir, "repo_catalog"))
    _sync_with_catalog(
        summary_table, repos, read_table(spark, data_dir, "repo_files", spread=True)
    )

    catalog_archives = join_hot_keys(
        _read_archive_listing(spark, data_dir), repos, ["repo"], "left_semi"
    )
    read_result = create_metrics_reader(_read_archives(spark, data_dir)).read_newest(
        summary_table.newer_than_stored(catalog_archives, ARCHIVE_ORDER)
    )
    if not read_result.chosen.isEmpty():
        summary_table.replace(
            repos.join(aggregate_archive_metrics(read_result), "repo")
        )
    return summary_table.read().drop("fetched_at")


def _read_before_and_after(
    spark: SparkSession, data_dir: str, reader: archives.ArchiveReader
) -> tuple[DataFrame, archives.ArchiveReadResult]:
    """Read the stored files and the latest readable archive for repositories that have both."""
    stored_repos = read_table(spark, data_dir, "repo_files").select("repo").distinct()
    after = reader.read_newest(
        join_hot_keys(
            _read_archive_listing(spark, data_dir), stored_repos, ["repo"], "left_semi"
        )
    )
    return (
        catalog.filter_by_repos(
            read_table(spark, data_dir, "repo_files", spread=True), after.chosen
        ),
        after,
    )


def dependency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependency additions, removals and version changes since each repository's source tree was stored."""

    def parse_archive_manifests(files: DataFrame) -> DataFrame:
        filtered_files = files.filter(is_manifest(col("path")) | isnotnull("verdict"))
        return filtered_files.select(
            *ARCHIVE_TREE_KEYS,
            "path",
            manifests.parse_manifest(col("content")).alias("manifest"),
        )

    reader = archives.ArchiveReader(
        _read_archives(spark, data_dir), parse_archive_manifests, (MANIFEST_NAME,)
    )
    before, after = _read_before_and_after(spark, data_dir, reader)
    parsed_manifests = migration.union_sides(
        manifests.parse_manifests(before), after.files
    )
    return migration.dependency_changes(
        parsed_manifests, read_table(spark, data_dir, "native_replacements")
    )


def native_migration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare before and after metrics, flagging repositories that removed libraries with a native replacement."""
    before, after = _read_before_and_after(
        spark, data_dir, create_metrics_reader(_read_archives(spark, data_dir))
    )
    file_metrics = materialize(
        migration.union_sides(code_metrics.compute_file_metrics(before), after.files)
    )
    lookups = (
        read_table(spark, data_dir, name)
        for name in ("native_replacements", "package_versions", "advisories")
    )
    return migration.compute_migration_effect(after.chosen, file_metrics, *lookups)
