"""Resolve the direct and transitive dependencies of repositories and the advisories that affect them.

Many repositories share the same releases, so the graph is replicated once per batch of repositories and each
repository is resolved locally within its batch; see ``fan_out``. When only advisories are needed, a reverse
traversal from the affected releases first prunes the graph to the nodes that can reach them.

``direct`` holds distinct rows of ``repo``, ``kind``, ``package`` and ``version``, and ``edges`` is the result of
``ecosystem.release_edges``. Both are read several times and should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from repocensus.functions.expressions import empty_array_if_null, collect_sorted_set
from repocensus.operators import graph
from repocensus.operators.advisories import affected_releases, get_max_severities
from repocensus.operators.catalog import select_popularity
from repocensus.operators.ecosystem import release_node
from repocensus.operators.fan_out import FanOutResult, collect_as_lists, fan_out
from repocensus.operators.registry import RELEASE_KEYS
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize, run_concurrently


class TaintedReleases(NamedTuple):
    nodes: DataFrame
    """Each ``node`` that is an affected dependency or can reach one, with its node ID in ``number``."""
    links: DataFrame
    """The edges between those node IDs."""
    lists: DataFrame
    """The node ID (``number``) of each affected dependency, with its advisories as array columns."""
    advisories: DataFrame
    """Each ``advisory_id`` with its ``severity`` and its numeric ID, ``advisory``."""
    packages: DataFrame
    """Each ``package`` named in an advisory, with its numeric ID, ``vulnerable_package``."""


class Exposures(NamedTuple):
    found: FanOutResult
    """The rows of ``direct`` with the advisory lists of every reachable affected release, including their own."""
    advisories: DataFrame
    """See ``TaintedReleases.advisories``."""


def _index_releases(
    direct: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``direct`` with releases replaced by node IDs (``number``), the indexed edges and the release lookup."""
    roots = direct.withColumn("node", release_node())
    nodes, indexed_edges = graph.index_graph(edges, roots.select("node"))
    roots = materialize(roots.drop(*RELEASE_KEYS).join(nodes, "node").drop("node"))
    return roots, indexed_edges, nodes.select("number", "node.*")


def _find_affected_releases(
    releases: DataFrame,
    advisories: DataFrame,
    advisory_index: DataFrame,
    package_index: DataFrame,
) -> DataFrame:
    """Return one row per affected release (``node``) and advisory, with the numeric IDs of ``TaintedReleases``."""
    affected = (
        affected_releases(releases, advisories)
        .join(advisory_index, "advisory_id")
        .join(package_index, "package")
    )
    return affected.withColumns(
        {"node": release_node(), "vulnerable_version": col("version")}
    )


def find_tainted_releases(
    edges: DataFrame, advisories: DataFrame, release_keys: Sequence[str] = RELEASE_KEYS
) -> TaintedReleases:
    """Find the releases that can reach an affected dependency, and the edges along which advisories propagate.

    ``release_keys`` selects which of ``vulnerable_package`` and ``vulnerable_version`` identify an affected release.
    The traversal needs no repository data, so it can run while repositories are being read.
    """
    (nodes, indexed_edges), advisory_index, package_index = run_concurrently(
        edges.sparkSession,
        lambda: graph.index_graph(edges),
        lambda: graph.assign_unique_ids(get_max_severities(advisories), "advisory"),
        lambda: graph.assign_unique_ids(
            advisories.select("package").distinct(), "vulnerable_package"
        ),
    )
    advisory_columns = [
        *advisory_index.columns,
        *(f"vulnerable_{name}" for name in release_keys),
    ]
    affected = _find_affected_releases(
        edges.select("target.*"), advisories, advisory_index, package_index
    )
    advisory_lists = materialize(
        collect_as_lists(
            affected.join(nodes, "node").select("number", *advisory_columns), "number"
        )
    )
    reachable = graph.compute_shortest_distances(
        advisory_lists.selectExpr("0 as origin", "number as node"),
        graph.reverse_edges(indexed_edges),
    ).hint("merge")
    nodes = nodes.join(reachable.selectExpr("node as number"), "number", "left_semi")
    indexed_edges = materialize(
        join_hot_keys(
            indexed_edges,
            reachable.selectExpr("node as target"),
            ["target"],
            "left_semi",
        )
    )
    return TaintedReleases(
        nodes, indexed_edges, advisory_lists, advisory_index, package_index
    )


def find_exposures(
    direct: DataFrame, tainted: TaintedReleases, advisories: DataFrame
) -> Exposures:
    """Find direct and transitive advisories for each row of ``direct``, using the ``find_tainted_releases`` result."""
    direct_advisories = _find_affected_releases(
        direct, advisories, tainted.advisories, tainted.packages
    )
    direct_advisories = collect_as_lists(
        direct_advisories.select(
            "node", *tainted.lists.drop("number", "length").columns
        ),
        "node",
    )
    # A direct release may be missing from the graph, so key its own advisories by a negative ID to avoid collisions.
    direct_advisories = graph.assign_unique_ids(direct_advisories, "number").withColumn(
        "number", -1 - col("number")
    )
    node_index = tainted.nodes.unionByName(direct_advisories.select("node", "number"))
    roots = materialize(
        direct.withColumn("node", release_node())
        .join(node_index.hint("merge"), "node")
        .drop("node")
    )
    findings = fan_out(
        roots,
        tainted.lists.unionByName(direct_advisories.drop("node")),
        "number",
        "advisory",
        tainted.links,
    )
    return Exposures(findings, tainted.advisories)


def installed_releases(direct: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every installed release per repository and dependency kind, at its minimum ``depth``."""
    roots, indexed_edges, releases = _index_releases(direct, edges)
    release_lists = releases.selectExpr(
        "number", "1 as length", *(f"array({name}) as {name}" for name in RELEASE_KEYS)
    )
    return (
        fan_out(roots, release_lists, "number", "package", indexed_edges)
        .rows("kind", *RELEASE_KEYS, "depth")
        .drop("slice")
    )


def with_vulnerabilities(repos: DataFrame, exposures: Exposures) -> DataFrame:
    """Add vulnerable package counts and advisory IDs to each repository, from package-level ``exposures``."""
    findings = exposures.found.rows(
        "kind", "vulnerable_package", "advisory_id", "depth"
    )
    # These sets are bounded by the size of the advisory table, regardless of repository size.
    by_repo = findings.groupBy("repo").agg(
        expr("size(collect_set(vulnerable_package)) as vulnerable_deps"),
        expr(
            "size(collect_set(vulnerable_package) filter (where depth = 0)) as direct_vulnerable_deps"
        ),
        expr(
            "size(collect_set(vulnerable_package) filter (where kind = 'runtime')) as runtime_vulnerable_deps"
        ),
        collect_sorted_set("advisory_id").alias("cves"),
    )
    counts = [
        expr(f"coalesce({name}, 0L) as {name}")
        for name in by_repo.columns
        if name.endswith("_deps")
    ]
    return repos.join(by_repo, "repo", "left").select(
        *repos.columns, *counts, empty_array_if_null("cves").alias("cves")
    )


def build_severity_cube(exposures: Exposures) -> DataFrame:
    """Aggregate findings by severity, dependency kind and direct or transitive reach. Subtotals are labelled 'all'."""
    finding_columns = (
        "kind",
        "vulnerable_package",
        "vulnerable_version",
        "advisory",
        "severity",
    )
    findings = exposures.found.rows(*finding_columns, "depth").withColumn(
        "reach", expr("if(depth = 0, 'direct', 'transitive')")
    )
    dimensions = ["severity", "kind", "reach"]
    # Pre-aggregate per repository and per advisory to reduce the row count before the cube's 8x expansion.
    partial_counts = findings.groupingSets(
        [[*dimensions, "repo"], [*dimensions, "advisory"]],
        *dimensions,
        "repo",
        "advisory",
    ).agg(count("*").alias("findings"))
    for dimension in dimensions:
        partial_counts = partial_counts.withColumn(
            dimension, explode(array(dimension, lit("all")))
        )
    return (
        partial_counts.groupBy(*dimensions, "repo", "advisory")
        .agg(F.sum("findings").alias("findings"))
        .groupBy(*dimensions)
        .agg(
            expr("sum(findings) filter (where repo is not null) as findings"),
            expr("count(repo) as repos"),
            expr("count(advisory) as advisories"),
        )
    )


def compute_blast_radius(exposures: Exposures, catalog: DataFrame) -> DataFrame:
    """Count the repositories affected by each advisory and sum their stars."""
    by_repo = exposures.found.rows("advisory", "depth")
    impact = (
        join_hot_keys(by_repo, select_popularity(catalog), ["repo"], "left")
        .groupBy("advisory")
        .agg(
            expr("count(*) as repos"),
            expr("count_if(depth = 0) as direct_repos"),
            expr("sum(stars) as stars"),
            expr("avg(depth) as mean_depth"),
        )
    )
    all_advisories = exposures.advisories.join(impact, "advisory", "left").drop(
        "advisory", "severity"
    )
    return all_advisories.fillna(0, ["repos", "direct_repos", "stars"])


def find_root_causes(exposures: Exposures) -> DataFrame:
    """Count the advisories each direct package introduces to a repository, and how many are exclusive to it."""
    return (
        exposures.found.rows("package", "advisory", "depth", "sharers")
        .groupBy("repo", "package")
        .agg(
            expr("count(*) as advisories"),
            expr("count_if(sharers = 1) as exclusive_advisories"),
            expr("min(depth) as least_depth"),
        )
    )


def compute_migration_savings(
    direct: DataFrame, edges: DataFrame, advisories: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Count each repository's releases and advisories with and without its replaceable direct dependencies."""
    flagged_deps = join_hot_keys(direct, replacements, ["package"], "left")
    replaced_packages = (
        flagged_deps.filter("native_api is not null")
        .groupBy("repo")
        .agg(collect_sorted_set("package").alias("replaced"))
    )
    flagged_deps = materialize(
        join_hot_keys(flagged_deps, replaced_packages, ["repo"], "left_semi")
    )
    roots, indexed_edges, releases = _index_releases(
        flagged_deps.selectExpr("repo", *RELEASE_KEYS, "native_api is null as stays"),
        edges,
    )
    advisory_index = graph.assign_unique_ids(
        advisories.select("advisory_id").distinct(), "advisory"
    )
    affected = (
        affected_releases(releases, advisories)
        .join(advisory_index, "advisory_id")
        .join(releases, list(RELEASE_KEYS))
    )
    release_members = releases.selectExpr(
        "number", "number as member", "true as is_release"
    )
    member_lists = materialize(
        collect_as_lists(
            release_members.union(affected.selectExpr("number", "advisory", "false")),
            "number",
        )
    )

    scenario_roots = roots.selectExpr(
        "repo",
        "number",
        "explode(if(stays, array(false, true), array(false))) as is_after",
    )
    installed = fan_out(
        scenario_roots, member_lists, "number", "member", indexed_edges
    ).rows("is_after", "is_release", "member")
    counts = installed.groupBy("repo").agg(
        expr("count_if(is_release and not is_after) as releases_before"),
        expr("count_if(is_release and is_after) as releases_after"),
        expr("count_if(not is_release and not is_after) as advisories_before"),
        expr("count_if(not is_release and is_after) as advisories_after"),
    )
    return replaced_packages.join(counts, "repo", "left").fillna(0)
