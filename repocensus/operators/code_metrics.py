"""Size, complexity and dependency metrics for source trees.

Each file is read once and reduced to a few metrics before any shuffle. Only the metrics are shuffled: first by tree
and path, which deduplicates rows and distributes monorepos evenly, and then as partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    rtrim,
    try_divide,
    when,
)

from repocensus.functions import paths, source_code
from repocensus.functions.expressions import zero_if_null
from repocensus.operators import manifests
from repocensus.operators.ordering import top_n_per_group
from repocensus.operators.skew import broadcast_if_small, join_hot_keys
from repocensus.workers import limit_batch_size
from repocensus.workspace import materialize

SUMMARY_METRICS = ("lines_of_code", "avg_complexity", "dependencies")
_ADDITIVE_METRICS = (
    "files",
    "lines_of_code",
    "functions",
    "total_complexity",
    "dependencies",
    "dev_dependencies",
)


@dataclass(frozen=True)
class FileRules:
    """Rules for selecting files to analyse. No folders are excluded, and the size limit applies only to complexity."""

    line_extensions: tuple[str, ...] = (".js",)
    complexity_extensions: tuple[str, ...] = (".js", ".jsx", ".ts", ".tsx")
    max_complexity_bytes: int = 1_000_000

    def for_lines(self) -> Column:
        return paths.has_extension(col("path"), self.line_extensions)

    def for_complexity(self) -> Column:
        within_limit = col("size_bytes") <= self.max_complexity_bytes
        return (
            paths.has_extension(col("path"), self.complexity_extensions) & within_limit
        )

    def suffixes(self) -> tuple[str, ...]:
        """Return the filename suffixes of all files whose content is needed."""
        return *self.line_extensions, *self.complexity_extensions, paths.MANIFEST_NAME

    def scan_batch(self, files: pa.RecordBatch) -> pa.Array:
        """Compute the ``scan`` column of ``compute_file_metrics`` for an Arrow batch already loaded in Python."""
        names = files["path"].to_pylist()
        sizes = files["size_bytes"].to_pylist()
        for_lines = pa.array(
            [name.endswith(self.line_extensions) for name in names], pa.bool_()
        )
        size_checks = zip(
            names,
            (size is not None and size <= self.max_complexity_bytes for size in sizes),
        )
        is_eligible = [
            within_limit and name.endswith(self.complexity_extensions)
            for name, within_limit in size_checks
        ]
        for_complexity = pa.array(is_eligible, pa.bool_())
        contents = pc.if_else(pc.or_(for_lines, for_complexity), files["content"], None)
        return source_code.scan_batch(files["path"], contents, for_complexity)


DEFAULT_RULES = FileRules()


def _file_error(requires_content: Column) -> Column:
    return when(requires_content & isnull("content"), "not UTF-8 text").otherwise(
        col("scan.problem")
    )


def count_code_lines_by_file(
    files: DataFrame, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's lines that contain more than comments, literals and punctuation; null if it ``failed``."""
    scan = source_code.scan_source(col("path"), col("content"), lit(False))
    line_counts = files.filter(rules.for_lines()).select(
        "repo", "path", scan["code_lines"].alias("code_lines")
    )
    return line_counts.dropDuplicates(["repo", "path"]).withColumn(
        "failed", isnull("code_lines")
    )


def count_physical_lines_by_repo(
    files: DataFrame, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Count physical lines per repository, a size metric that needs no Python UDF."""
    lines = source_code.physical_lines(col("content")).alias("lines")
    by_file = (
        files.filter(rules.for_lines())
        .select("repo", "path", lines)
        .dropDuplicates(["repo", "path"])
    )
    return by_file.groupBy("repo").agg(
        count("*").alias("files"),
        count_if(isnull("lines")).alias("unreadable_files"),
        zero_if_null(F.sum("lines")).alias("physical_lines"),
    )


def compute_file_complexities(
    files: DataFrame, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Return each file's per-function ``complexities`` in order, or the ``problem`` that prevented analysis."""
    always_true = lit(True)
    return (
        files.filter(rules.for_complexity())
        .withColumn(
            "scan", source_code.scan_source(col("path"), col("content"), always_true)
        )
        .select(
            "repo",
            "path",
            "scan.complexities",
            _file_error(always_true).alias("problem"),
        )
        .dropDuplicates(["repo", "path"])
    )


def explode_functions(file_complexities: DataFrame) -> DataFrame:
    """Explode the output of ``compute_file_complexities`` into one row per function."""
    return file_complexities.select(
        "repo", "path", posexplode("complexities").alias("ordinal", "complexity")
    )


def compute_file_metrics(
    files: DataFrame, tree: Sequence[str] = ("repo",), rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per file in each ``tree`` with its metrics, parsed ``manifest`` and any ``problem``."""
    limit_batch_size(files.sparkSession)
    content = when(rules.for_lines() | rules.for_complexity(), col("content"))
    scan = source_code.scan_source(col("path"), content, rules.for_complexity())
    return measure_scanned(files.withColumn("scan", scan), tree, rules)


def measure_scanned(
    files: DataFrame, tree: Sequence[str], rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the output of ``compute_file_metrics`` for files that already have a ``scan`` column."""
    path, content = col("path"), col("content")
    for_lines = rules.for_lines()
    for_complexity = rules.for_complexity()
    is_manifest = paths.is_manifest(path)
    with_manifest = files.withColumn(
        "manifest", when(is_manifest, manifests.parse_manifest(content))
    )
    manifest_error = when(
        is_manifest & isnull("manifest"), "not one strict JSON object"
    )
    return with_manifest.select(
        *tree,
        "path",
        expr("1L as files"),
        when(for_lines, col("scan.code_lines")).alias("lines_of_code"),
        expr("bigint(array_size(scan.complexities)) as functions"),
        expr(
            "aggregate(scan.complexities, 0L, (total, one) -> total + one) as total_complexity"
        ),
        expr("array_max(scan.complexities) as max_complexity"),
        manifests.dependency_count(col("manifest"), "runtime").alias("dependencies"),
        manifests.dependency_count(col("manifest"), "dev").alias("dev_dependencies"),
        "manifest",
        coalesce(
            _file_error(for_lines | for_complexity | is_manifest), manifest_error
        ).alias("problem"),
    ).dropDuplicates([*tree, "path"])


def unanalysed_files(
    file_metrics: DataFrame, tree: Sequence[str] = ("repo",)
) -> DataFrame:
    return file_metrics.filter("problem is not null").select(*tree, "path", "problem")


def get_valid_manifests(
    file_metrics: DataFrame, tree: Sequence[str] = ("repo",)
) -> DataFrame:
    """Return the manifests already parsed by ``compute_file_metrics``, matching the output of ``parse_manifests``."""
    return file_metrics.filter("manifest is not null").select(*tree, "path", "manifest")


def aggregate_metrics(
    file_metrics: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = SUMMARY_METRICS,
) -> DataFrame:
    """Aggregate file metrics per group, defaulting to 0. Complexity is averaged over functions, not files."""
    avg_complexity = try_divide(F.sum("total_complexity"), F.sum("functions"))
    return file_metrics.groupBy(*group_cols).agg(
        *(
            zero_if_null(
                avg_complexity if name == "avg_complexity" else F.sum(name)
            ).alias(name)
            for name in metrics
        )
    )


def with_aggregated_metrics(
    df: DataFrame,
    file_metrics: DataFrame,
    join_keys: Sequence[str] = ("repo",),
    metrics: Sequence[str] = SUMMARY_METRICS,
) -> DataFrame:
    """Left join aggregated file metrics to ``df``, filling in zeros for rows with no files."""
    return df.join(
        aggregate_metrics(file_metrics, join_keys, metrics), list(join_keys), "left"
    ).fillna(0, list(metrics))


def normalize_scopes(scopes: DataFrame) -> DataFrame:
    """Strip trailing slashes from scope paths and drop null or empty scopes."""
    return scopes.select(
        "repo", rtrim("path_usado", lit("/")).alias("path_usado")
    ).filter("path_usado != ''")


def filter_by_scope(files: DataFrame, scopes: DataFrame) -> DataFrame:
    """Keep the files under each repository's scope path, or all of its files if it has no scope."""
    with_scope = join_hot_keys(files, normalize_scopes(scopes), ["repo"], "left")
    return with_scope.filter(paths.is_within(col("path"), col("path_usado"))).drop(
        "path_usado"
    )


def compute_scoped_file_metrics(files: DataFrame, scopes: DataFrame) -> DataFrame:
    """Run ``compute_file_metrics`` on in-scope files. Other files are filtered out before analysis."""
    return compute_file_metrics(filter_by_scope(files, broadcast_if_small(scopes)))


def with_scoped_metrics(
    repos: DataFrame, scoped_metrics: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Add each repository's scope and the aggregated metrics of its in-scope files."""
    with_scope = repos.join(normalize_scopes(scopes), "repo", "left")
    return with_aggregated_metrics(
        with_scope,
        scoped_metrics,
        metrics=("files", *SUMMARY_METRICS, "dev_dependencies"),
    )


def aggregate_metrics_by_package(
    file_metrics: DataFrame, file_listing: DataFrame
) -> DataFrame:
    """Aggregate metrics by ``package_dir``, the folder of each file's nearest enclosing manifest.

    ``file_listing`` must list the same files as ``file_metrics``; locating manifests there avoids a second analysis.
    """
    folder = paths.parent_folder(col("path"))
    package_dirs = (
        manifests.filter_manifest_files(file_listing)
        .select("repo", folder.alias("candidate"))
        .distinct()
    )
    by_folder = file_metrics.groupBy("repo", folder.alias("folder")).agg(
        *(F.sum(n).alias(n) for n in _ADDITIVE_METRICS)
    )
    # An equi-join on ancestor paths avoids comparing every folder in a monorepo with every one of its packages.
    candidates = by_folder.withColumn(
        "candidate", explode(paths.folder_and_ancestors(col("folder")))
    )
    enclosing = join_hot_keys(
        candidates,
        package_dirs.withColumn("length", length("candidate")),
        ["repo", "candidate"],
        "left",
    )
    with_package = enclosing.groupBy(*by_folder.columns).agg(
        left("folder", zero_if_null(F.max("length"))).alias("package_dir")
    )
    return aggregate_metrics(
        with_package, ["repo", "package_dir"], ("files", *SUMMARY_METRICS)
    )


def aggregate_metrics_by_area(file_metrics: DataFrame) -> DataFrame:
    """Aggregate each repository's metrics by area: first-party code, vendored libraries, tests and examples."""
    by_area = aggregate_metrics(
        file_metrics.withColumn("area", paths.code_area(col("path"))),
        ["repo", "area"],
        ("files", *SUMMARY_METRICS),
    )
    total_lines = F.sum("lines_of_code").over(Window.partitionBy("repo"))
    return by_area.withColumn("line_share", try_divide("lines_of_code", total_lines))


def find_hotspots(
    files: DataFrame, limit: int, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Return each repository's top files by total complexity, with their ``share`` of the repository total."""
    output_cols = ("path", "functions", "total_complexity", "max_complexity")
    file_metrics = compute_file_metrics(
        files.filter(rules.for_complexity()), rules=rules
    )
    by_file = materialize(
        file_metrics.filter("functions > 0").select("repo", *output_cols)
    )
    by_repo = by_file.groupBy("repo").agg(F.sum("total_complexity").alias("whole"))
    top_files = top_n_per_group(
        by_file, ["repo"], [desc("total_complexity"), "path"], limit
    )
    return top_files.join(by_repo, "repo").selectExpr(
        "repo", "rank", *output_cols, "total_complexity / whole as share"
    )


def compute_complexity_distribution(
    functions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the mean, maximum and percentiles of function complexity by repository language.

    Complexity has low cardinality, so a histogram is smaller than a quantile sketch and gives exact percentiles.
    """
    by_repo = functions.groupBy("repo", "complexity").agg(count("*").alias("functions"))
    languages = catalog.select(
        col("full_name").alias("repo"), lower("language").alias("language")
    )
    histogram = (
        by_repo.join(languages, "repo", "left")
        .groupBy(coalesce("language", lit("unknown")).alias("language"), "complexity")
        .agg(F.sum("functions").alias("functions"))
    )
    window = Window.partitionBy("language")
    cumulative_percent = (
        100
        * F.sum("functions").over(window.orderBy("complexity"))
        / F.sum("functions").over(window)
    )
    return (
        histogram.withColumn("percent", cumulative_percent)
        .groupBy("language")
        .agg(
            expr("sum(functions) as functions"),
            expr("sum(functions * complexity) / sum(functions) as mean_complexity"),
            expr("max(complexity) as max_complexity"),
            *(
                expr(f"min(complexity) filter (where percent >= {p}) as p{p}")
                for p in (50, 90, 99)
            ),
        )
    )
