"""Compare a repository's stored source tree (before) with its latest download (after)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, expr, isnotnull, lit

from repocensus.functions.expressions import empty_array_if_null, collect_sorted_set
from repocensus.operators import advisories, code_metrics, manifests, registry
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize

SIDES = ("before", "after")
_TREE_KEYS = ("repo", "side")


def union_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union the file records of both trees using the columns of ``before``, tagging each row with its ``side``."""
    tagged_before, tagged_after = (
        df.select(*before.columns, lit(side).alias("side"))
        for side, df in zip(SIDES, (before, after))
    )
    return tagged_before.union(tagged_after)


def _pivot_by_side(value_column: str, prefix: str) -> list[Column]:
    """Build aggregate expressions that pivot a column into ``<prefix>_before`` and ``<prefix>_after``."""
    return [
        expr(f"max({value_column}) filter (where side = '{side}') as {prefix}_{side}")
        for side in SIDES
    ]


def diff_files(
    before: DataFrame, after: DataFrame, replaced_repos: DataFrame
) -> DataFrame:
    """Classify the change to each file when the trees of ``replaced_repos`` are overwritten by those in ``after``."""
    fingerprint = "struct(size_bytes, sha2(content, 256) as content_sha256)"
    old_files = before.selectExpr("repo", "path", f"{fingerprint} as old")
    old_files = join_hot_keys(
        old_files,
        replaced_repos.selectExpr("repo", "true as replaced"),
        ["repo"],
        "left",
    )
    joined = old_files.join(
        after.selectExpr("repo", "path", f"{fingerprint} as new"),
        ["repo", "path"],
        "full",
    )
    return joined.withColumn(
        "new", expr("if(replaced, new, coalesce(new, old))")
    ).selectExpr(
        "repo",
        "path",
        """case when old is null then 'inserted' when new is null then 'deleted'
                when old <=> new then 'kept' else 'updated' end as action""",
        "new.*",
    )


def dependency_changes(
    parsed_manifests: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return the dependencies that were added, removed or given a new version spec between the two trees."""
    keys = ("repo", "path", "kind", "package")
    changes = (
        manifests.extract_declared_dependencies(parsed_manifests)
        .groupBy(*keys)
        .agg(
            expr(
                "case when count(*) = 2 then 'changed' when some(side = 'after') then 'added' else 'removed' end"
            ),
            *_pivot_by_side("spec", "spec"),
        )
        .toDF(*keys, "change", "spec_before", "spec_after")
        .filter("change != 'changed' or spec_before is distinct from spec_after")
    )
    return join_hot_keys(changes, replacements, ["package"], "left")


def compute_migration_effect(
    repos: DataFrame,
    file_metrics: DataFrame,
    replacements: DataFrame,
    releases: DataFrame,
    known_advisories: DataFrame,
) -> DataFrame:
    """Compute each repository's before/after metrics, direct advisory counts and ``dropped`` replaceable libraries."""
    declared = manifests.extract_declared_dependencies(
        code_metrics.get_valid_manifests(file_metrics, _TREE_KEYS)
    )
    dropped_packages = (
        join_hot_keys(
            declared.filter("kind = 'runtime'"), replacements, ["package"], "left_semi"
        )
        .groupBy("repo", "package")
        .agg(expr("every(side = 'before') as gone"))
        .filter("gone")
        .groupBy("repo")
        .agg(collect_sorted_set("package").alias("dropped"))
    )
    direct = registry.get_direct_releases(
        registry.resolve_versions(declared, releases), *_TREE_KEYS
    )
    advisory_counts = (
        advisories.findings(materialize(direct), known_advisories)
        .groupBy(*_TREE_KEYS)
        .agg(count_distinct("advisory_id").alias("advisories"))
    )
    repo_metrics = (
        code_metrics.aggregate_metrics(file_metrics, _TREE_KEYS)
        .join(advisory_counts, list(_TREE_KEYS), "left")
        .groupBy("repo")
        .agg(
            *_pivot_by_side("lines_of_code", "lines"),
            *_pivot_by_side("avg_complexity", "complexity"),
            *_pivot_by_side("dependencies", "dependencies"),
            *_pivot_by_side("advisories", "advisories"),
        )
    )
    migration_status = (
        repos.select("repo")
        .join(dropped_packages, "repo", "left")
        .select(
            "repo",
            isnotnull("dropped").alias("migrated"),
            empty_array_if_null("dropped").alias("dropped"),
        )
    )
    return migration_status.join(repo_metrics, "repo", "left").fillna(0)
