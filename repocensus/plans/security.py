"""Jobs that audit repository dependencies against known security advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repocensus.operators import (
    advisories,
    ecosystem,
    installs,
    libraries,
    manifests,
    registry,
)
from repocensus.plans.dependencies import read_parsed_manifests, resolve_version_ranges
from repocensus.sources.bundles import write_bundle
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.sinks import LARGE_DICTIONARY_OPTIONS, write_table, write_tables
from repocensus.sources.tables import read_table
from repocensus.workspace import materialize, resolve_output_folder, run_concurrently

__all__ = [
    "advisory_alias_groups",
    "advisory_blast_radius",
    "advisory_feed_merge",
    "approx_install_footprint",
    "audit_coverage",
    "dependency_cycles",
    "findings_by_severity",
    "match_advisories",
    "native_migration_savings",
    "package_criticality",
    "removable_dependencies",
    "security_report",
    "transitive_dependencies",
    "upgrade_recommendations",
    "vulnerability_rollup",
    "vulnerable_paths",
    "vulnerable_root_causes",
]

REPORT_DESCRIPTIONS = {
    "audit_coverage": "How much of what each repository declares could be checked.",
    "unresolved_dependencies": "The declarations that couldn't be checked, and so are not known to be safe.",
    "vulnerability_rollup": "Each repository's vulnerable packages and their advisories.",
    "findings_by_severity": "All findings by severity, kind of dependency and directness.",
    "advisory_blast_radius": "How many repositories each advisory reaches.",
    "vulnerable_root_causes": "The direct dependencies that bring the advisories in.",
    "upgrade_recommendations": "The smallest safe upgrade for each vulnerable direct dependency.",
}


def _read_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advisories")


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "package_versions")


def _read_release_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ecosystem.release_edges(read_table(spark, data_dir, "package_edges"))


def _read_stored_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_files").select("repo").distinct()


def _load_direct_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        registry.get_direct_releases(
            resolve_version_ranges(spark, data_dir), "repo", "kind"
        )
    )


def _load_direct_releases_and_edges(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: _load_direct_releases(spark, data_dir),
        lambda: _read_release_edges(spark, data_dir),
    )


def load_tainted_releases(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> installs.TaintedReleases:
    return installs.find_tainted_releases(
        _read_release_edges(spark, data_dir),
        _read_advisories(spark, data_dir),
        group_cols,
    )


def _load_exposures(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> installs.Exposures:
    direct, tainted = run_concurrently(
        spark,
        lambda: _load_direct_releases(spark, data_dir),
        lambda: load_tainted_releases(spark, data_dir, *group_cols),
    )
    return installs.find_exposures(direct, tainted, _read_advisories(spark, data_dir))


def _parse_and_resolve_manifests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(read_parsed_manifests(spark, data_dir))
    resolved = registry.resolve_versions(
        manifests.extract_declared_dependencies(parsed), _read_registry(spark, data_dir)
    )
    return parsed, materialize(resolved)


def match_advisories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the advisories that affect each repository's direct dependencies.

    Writes ``findings``. Dependencies that couldn't be checked are written to ``unresolved_dependencies``.
    """
    resolved = materialize(resolve_version_ranges(spark, data_dir))
    findings, _ = write_tables(
        resolve_output_folder(spark, out_dir),
        findings=advisories.findings(
            resolved.drop("path", "spec"), _read_advisories(spark, data_dir)
        ).distinct(),
        unresolved_dependencies=registry.filter_unresolved(resolved),
    )
    return findings


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audit coverage per repository, so that unchecked dependencies aren't mistaken for safe ones."""
    return advisories.compute_coverage(
        *_parse_and_resolve_manifests(spark, data_dir),
        _read_advisories(spark, data_dir),
    )


def upgrade_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest safe upgrade for each vulnerable direct dependency."""
    direct = materialize(
        registry.get_direct_releases(resolve_version_ranges(spark, data_dir), "repo")
    )
    return advisories.find_safe_upgrades(
        direct, _read_registry(spark, data_dir), _read_advisories(spark, data_dir)
    )


def transitive_dependencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the transitive closure of each repository's dependencies.

    Writes ``installed_releases``.
    """
    installed = installs.installed_releases(
        *_load_direct_releases_and_edges(spark, data_dir)
    )
    return write_table(
        installed,
        f"{resolve_output_folder(spark, out_dir)}/installed_releases",
        **LARGE_DICTIONARY_OPTIONS,
    )


def vulnerability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repository's vulnerable packages (direct, development and transitive) and their advisories."""
    return installs.with_vulnerabilities(
        _read_stored_repos(spark, data_dir), _load_exposures(spark, data_dir, "package")
    )


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate findings by severity, dependency kind and direct vs. transitive, with subtotals."""
    return installs.build_severity_cube(
        _load_exposures(spark, data_dir, "package", "version")
    )


def advisory_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories each advisory affects, directly or transitively."""
    catalog = read_table(spark, data_dir, "repo_catalog")
    return installs.compute_blast_radius(_load_exposures(spark, data_dir), catalog)


def vulnerable_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each repository's advisories to direct dependencies and report the impact of removing each dependency."""
    return installs.find_root_causes(_load_exposures(spark, data_dir))


def removable_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runtime dependencies that introduce advisories but are never imported, and so are the cheapest to fix.

    Scans all source files regardless of type or size. Development dependencies and their advisories are excluded,
    since tools are run rather than imported.
    """
    declared = manifests.extract_declared_dependencies(
        read_parsed_manifests(spark, data_dir)
    ).filter("kind = 'runtime'")
    runtime_deps = materialize(
        registry.resolve_versions(declared, _read_registry(spark, data_dir))
    )
    unused_deps = libraries.classify_package_usage(
        read_table(spark, data_dir, "repo_files", spread=True), runtime_deps
    ).filter("status = 'unused'")
    direct = registry.get_direct_releases(runtime_deps, "repo", "kind")
    exposures = installs.find_exposures(
        direct,
        load_tainted_releases(spark, data_dir),
        _read_advisories(spark, data_dir),
    )
    return installs.find_root_causes(exposures).join(
        unused_deps, ["repo", "package"], "left_semi"
    )


def native_migration_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the releases and advisories each repository would eliminate by replacing libraries with built-ins."""
    replacements = read_table(spark, data_dir, "native_replacements")
    return installs.compute_migration_savings(
        *_load_direct_releases_and_edges(spark, data_dir),
        _read_advisories(spark, data_dir),
        replacements,
    )


def security_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the full audit as one bundle, scanning the source trees and traversing the dependency graph only once.

    Writes ``tables`` and ``index``, and returns the index.
    """
    known_advisories = _read_advisories(spark, data_dir)
    catalog = read_table(spark, data_dir, "repo_catalog")
    parsed, resolved = _parse_and_resolve_manifests(spark, data_dir)
    direct = materialize(registry.get_direct_releases(resolved, "repo", "kind"))
    tainted, upgrades = run_concurrently(
        spark,
        lambda: load_tainted_releases(spark, data_dir, "package", "version"),
        lambda: advisories.find_safe_upgrades(
            direct.drop("kind").distinct(),
            _read_registry(spark, data_dir),
            known_advisories,
        ),
    )
    exposures = installs.find_exposures(direct, tainted, known_advisories)
    tables = {
        "audit_coverage": advisories.compute_coverage(
            parsed, resolved, known_advisories
        ),
        "unresolved_dependencies": registry.filter_unresolved(resolved),
        "vulnerability_rollup": installs.with_vulnerabilities(
            _read_stored_repos(spark, data_dir), exposures
        ),
        "findings_by_severity": installs.build_severity_cube(exposures),
        "advisory_blast_radius": installs.compute_blast_radius(exposures, catalog),
        "vulnerable_root_causes": installs.find_root_causes(exposures),
        "upgrade_recommendations": upgrades,
    }
    return write_bundle(
        {},
        tables,
        resolve_output_folder(spark, out_dir),
        file_format,
        REPORT_DESCRIPTIONS,
    )


def vulnerable_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest dependency path to a vulnerable release from every release that installs one."""
    releases = _read_registry(spark, data_dir)
    edges = _read_release_edges(spark, data_dir)
    return ecosystem.paths_to_vulnerable(
        releases, edges, _read_advisories(spark, data_dir)
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of releases with circular dependencies."""
    return ecosystem.cycles(_read_release_edges(spark, data_dir))


def package_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each package's criticality by running PageRank on the registry's dependency graph."""
    return ecosystem.criticality(
        _read_registry(spark, data_dir), read_table(spark, data_dir, "package_edges")
    )


def approx_install_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many releases each release in the registry installs."""
    return ecosystem.install_footprints(
        _read_registry(spark, data_dir), _read_release_edges(spark, data_dir)
    )


def advisory_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CVE and GHSA IDs that refer to the same vulnerability."""
    return advisories.build_alias_groups(_read_advisories(spark, data_dir))


def get_advisories_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of affected ranges, keyed by advisory. A withdrawn advisory has one row with a null package."""
    schema = """advisory_id string, package string, introduced string, fixed string, severity string,
                update_id bigint, modified_at timestamp"""
    return KeyedTable(spark, f"{out_dir}/advisories", schema, ("advisory_id",))


def advisory_feed_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of new, revised and withdrawn advisories into a stored copy of the advisory table.

    Maintains the ``advisories`` table. The merge is idempotent, and batches may arrive out of order.
    """
    target_table = get_advisories_table(spark, resolve_output_folder(spark, out_dir))
    if not target_table.exists():
        target_table.overwrite(
            _read_advisories(spark, data_dir).drop("aliases", "published_at").distinct()
        )
    revisions = advisories.get_latest_revisions(
        read_table(spark, data_dir, "advisory_updates")
    )
    target_table.upsert(
        advisories.explode_revision_ranges(revisions), advisories.REVISION_ORDER
    )
    return target_table.read().filter("package is not null").drop("modified_at")
