"""Match security advisories to releases and assess their impact on direct dependencies.

Advisories are always matched against distinct releases first, and only then joined to the much larger set of
installed dependency rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    when,
)

from repocensus.functions import versions
from repocensus.functions.expressions import zero_if_null
from repocensus.functions.text import equals_ignoring_case
from repocensus.operators import graph
from repocensus.operators.ordering import (
    with_sequence_position,
    latest,
    partition_by_range,
)
from repocensus.operators.registry import (
    RELEASE_KEYS,
    explode_release_lines,
    filter_plain_releases,
)
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize

SEVERITIES = ("low", "moderate", "high", "critical")
REVISION_ORDER = ("modified_at", "update_id")


def affected_releases(releases: DataFrame, advisories: DataFrame) -> DataFrame:
    """Return the distinct (package, version, advisory_id) rows where ``introduced <= version < fixed``.

    Only plain versions can match, and a bound that isn't a plain version is treated as unbounded. The join key includes
    the range's enclosing release line, which limits comparisons and reduces skew from packages with many releases
    and ranges.
    """
    bounds = col("lowest"), col("beyond")
    ranges = advisories.select(
        "package",
        "advisory_id",
        versions.version_numbers("introduced").alias("lowest"),
        versions.version_numbers("fixed").alias("beyond"),
    )
    candidates = join_hot_keys(
        explode_release_lines(releases.select(*RELEASE_KEYS).distinct()),
        ranges.distinct().withColumn("line", versions.enclosing_line(*bounds)),
        ["package", "line"],
    )
    return (
        candidates.filter(versions.in_range(col("numbers"), *bounds))
        .select(*RELEASE_KEYS, "advisory_id")
        .distinct()
    )


def findings(installed: DataFrame, advisories: DataFrame) -> DataFrame:
    """Join each row to every ``advisory_id`` that affects its release. ``installed`` is read twice."""
    return join_hot_keys(
        installed, affected_releases(installed, advisories), RELEASE_KEYS
    )


def get_max_severities(advisories: DataFrame) -> DataFrame:
    """Return each advisory's highest recognized ``severity`` in lowercase, or 'unknown' if it has none."""
    max_rank = F.max(
        array_position(
            array(*(equals_ignoring_case("severity", name) for name in SEVERITIES)),
            True,
        )
    )
    severity = get(lit(["unknown", *SEVERITIES]), zero_if_null(max_rank).cast("int"))
    return advisories.groupBy("advisory_id").agg(severity.alias("severity"))


def get_max_severities_with_aliases(advisories: DataFrame) -> DataFrame:
    """Extend ``get_max_severities`` to aliases: an unrated id inherits the highest severity in its alias group."""
    known_severities = get_max_severities(advisories).filter("severity != 'unknown'")
    ids = materialize(
        build_alias_groups(advisories).join(known_severities, "advisory_id", "left")
    )
    group_severities = get_max_severities(
        ids.selectExpr("group_id as advisory_id", "severity")
    ).toDF("group_id", "of_flaw")
    joined = join_hot_keys(ids, group_severities, ["group_id"])
    return joined.selectExpr("advisory_id", "coalesce(severity, of_flaw) as severity")


def compute_coverage(
    manifests: DataFrame, resolved: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Compute the audit coverage of each repository's declared dependencies and the resulting ``verdict``."""
    affected = (
        affected_releases(resolved, advisories)
        .select(*RELEASE_KEYS, lit(True).alias("hit"))
        .distinct()
    )
    dependency_counts = (
        join_hot_keys(resolved, affected, RELEASE_KEYS, "left")
        .groupBy("repo")
        .agg(
            expr("count(*) as declared"),
            expr("count(version) as resolved"),
            expr("count(hit) as affected"),
        )
    )
    manifest_counts = manifests.groupBy("repo").agg(
        expr("count(*) as manifests"),
        expr("count_if(manifest is null) as invalid_manifests"),
    )
    return (
        manifest_counts.join(dependency_counts, "repo", "left")
        .fillna(0)
        .selectExpr(
            *manifest_counts.columns,
            "declared",
            "declared - resolved as unresolved",
            "affected",
            "resolved - affected as clear",
            """case when affected > 0 then 'vulnerable'
                    when resolved < declared or invalid_manifests > 0 then 'incomplete'
                    else 'clear' end as verdict""",
        )
    )


def find_safe_upgrades(
    direct_deps: DataFrame, registry: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Return the vulnerable rows of ``direct_deps`` with the next higher registry version that no advisory affects."""
    combined = registry.select(*RELEASE_KEYS, lit(True).alias("listed")).union(
        direct_deps.select(*RELEASE_KEYS, lit(False))
    )
    releases = combined.groupBy(*RELEASE_KEYS).agg(F.max("listed").alias("listed"))
    counts = (
        affected_releases(releases, advisories)
        .groupBy(*RELEASE_KEYS)
        .agg(count("*").alias("advisories"))
    )
    partitioned = partition_by_range(
        filter_plain_releases(releases).join(counts, list(RELEASE_KEYS), "left"),
        "package",
        "numbers",
    )
    safe_version = when(col("listed") & isnull("advisories"), col("numbers"))
    upgrades = (
        with_sequence_position(
            partitioned, ["package"], ["numbers"], following=safe_version
        )
        .filter("advisories is not null")
        .select(
            *RELEASE_KEYS,
            "advisories",
            versions.version_text(col("following")).alias("safe_version"),
            versions.classify_upgrade(col("numbers"), col("following")).alias(
                "upgrade"
            ),
        )
    )
    return join_hot_keys(direct_deps, upgrades, RELEASE_KEYS)


def get_latest_revisions(updates: DataFrame) -> DataFrame:
    """Return the latest revision of each advisory in a feed batch, regardless of arrival time."""
    return latest(updates.drop("received_at"), ["advisory_id"], REVISION_ORDER)


def explode_revision_ranges(revisions: DataFrame) -> DataFrame:
    """Explode revisions into one advisory row per affected range.

    A revision that is withdrawn or affects nothing produces a tombstone row with a null package. Storing it prevents
    a late-arriving older revision from restoring the advisory.
    """
    active_ranges_sql = "array_distinct(filter(affected, range -> range.package is not null and withdrawn is not true))"
    return revisions.selectExpr(
        "advisory_id",
        f"inline_outer({active_ranges_sql})",
        "severity",
        "update_id",
        "modified_at",
    )


def build_alias_groups(advisories: DataFrame) -> DataFrame:
    """Map each id to the smallest id for the same vulnerability, treating aliases as undirected edges."""
    edges = advisories.selectExpr(
        "advisory_id as source", "explode(aliases) as target"
    ).filter("target != ''")
    entries = advisories.selectExpr("advisory_id as node", "true as has_entry")
    all_ids = entries.union(edges.selectExpr("target", "false"))
    nodes = all_ids.groupBy("node").agg(F.max("has_entry").alias("has_entry"))
    grouped = nodes.join(
        graph.find_connected_components(edges), "node", "left"
    ).selectExpr(
        "node as advisory_id", "coalesce(group, node) as group_id", "has_entry"
    )
    group_sizes = grouped.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_hot_keys(grouped, group_sizes, ["group_id"]).select(
        "advisory_id", "group_id", "group_size", "has_entry"
    )


def count_distinct_vulnerabilities(
    records: DataFrame, alias_groups: DataFrame
) -> DataFrame:
    """Count the distinct vulnerabilities in each repository's ``ids``, using the output of ``build_alias_groups``.

    Expects one record per repository. An id missing from the advisories counts as a separate vulnerability.
    """
    reported_ids = records.selectExpr("repo", "explode_outer(ids) as advisory_id")
    return (
        join_hot_keys(reported_ids, alias_groups, ["advisory_id"], "left")
        .groupBy("repo")
        .agg(
            expr("count(advisory_id) as reported_ids"),
            expr("count(distinct coalesce(group_id, advisory_id)) as flaws"),
            expr("count(advisory_id) - count(group_id) as unknown_ids"),
        )
    )
