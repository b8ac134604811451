"""Tests for the jobs' shuffle, broadcast and Python data transfer volumes, using synthetic data."""

import hashlib
import json
import random

import pytest

from repocensus.operators import fan_out, graph
from repocensus.plans import downloads, reports, security
from repocensus.sources import bundles
from repocensus.sources.tables import read_table
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_shuffle_write_bytes,
    plans_run,
    run_sql,
    settings,
    make_source_file,
    find_plan_nodes,
    to_tuples,
    utc,
    write_tables,
    build_zip,
)


def generate_names(prefix, count):
    return [
        f"{prefix}-{hashlib.sha256(f'{prefix}{n}'.encode()).hexdigest()[:16]}"
        for n in range(count)
    ]


REPOS = generate_names("repo", 300)
TOOLS = generate_names("tool", 300)
LEAVES = generate_names("leaf", 300)
IDS = generate_names("GHSA", 300)
INSTALL_COUNT = len(REPOS) * len(LEAVES)
REPO_TOOL_PAIRS = list(
    zip(generate_names("repo", 1_500), generate_names("tool", 1_500))
)
LARGE_INSTALL_COUNT = len(REPO_TOOL_PAIRS) * len(LEAVES)


def write_shared_dependency_tables(data_dir, repos, tools):
    """Write tables where each repository's tool depends on a shared core package with vulnerable leaf dependencies."""
    manifests = [json.dumps({"dependencies": {tool: "1.0.0"}}) for tool in tools]
    edges = [*((tool, "core") for tool in tools), *(("core", leaf) for leaf in LEAVES)]
    return write_tables(
        data_dir,
        repo_files=[
            make_source_file(repo, "package.json", manifest)
            for repo, manifest in zip(repos, manifests)
        ],
        package_edges=[(source, "1.0.0", target, "1.0.0") for source, target in edges],
        advisories=[
            (advisory_id, leaf, None, None, "high")
            for advisory_id, leaf in zip(IDS, LEAVES)
        ],
        native_replacements=[(tool, "fetch") for tool in tools],
    )


@pytest.fixture(scope="module")
def common_core(tmp_path_factory):
    return write_shared_dependency_tables(
        tmp_path_factory.mktemp("common_core"), REPOS, TOOLS
    )


@pytest.fixture(scope="module")
def popular_core(tmp_path_factory):
    """Dataset where so many repositories share the core package that transitive installs far outnumber input rows."""
    return write_shared_dependency_tables(
        tmp_path_factory.mktemp("popular_core"), *zip(*REPO_TOOL_PAIRS)
    )


def run_with_shuffle_limit(spark, job, data_dir, max_shuffle_bytes):
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = to_tuples(job(spark, data_dir))
    assert get_shuffle_write_bytes(spark) - bytes_before < max_shuffle_bytes
    return rows


def test_security_report_limits_shuffle_bytes_per_finding(spark, common_core):
    report_index = run_with_shuffle_limit(
        spark, security.security_report, common_core, 200 * INSTALL_COUNT
    )
    row_counts = {name: count for name, _, count, *_ in report_index}
    assert row_counts["vulnerable_root_causes"] == len(REPOS) and row_counts[
        "advisory_blast_radius"
    ] == len(IDS)


def test_fan_out_splits_large_repo_and_colocates_equal_members(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "ROWS_PER_SLICE", 50)
    member_rows = [
        (release, member, release + member)
        for release in range(10)
        for member in range(40)
    ]
    repo_releases = [("small", 0), *(("large", release) for release in range(10))]
    member_lists = fan_out.collect_as_lists(
        spark.createDataFrame(member_rows, "release int, member int, depth int"),
        "release",
    )
    with settings(spark, LARGE_DATA_CONF):
        result = fan_out.fan_out(
            spark.createDataFrame(repo_releases, "repo string, release int"),
            member_lists,
            "release",
            "member",
        )
        rows = to_tuples(result.rows("member", "depth"))
    expected = [
        (repo, member, depth)
        for repo, repo_release in repo_releases
        for release, member, depth in member_rows
        if release == repo_release
    ]
    assert_same_rows(
        [(repo, member, depth) for repo, _, member, depth in rows], expected
    )
    assert (
        len({row[:3] for row in rows}) == 2 * 40 and len({row[:2] for row in rows}) > 5
    )


def test_shortest_distances_include_all_origins_across_multiple_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "ORIGINS_PER_LIST", 2)
    chain_edges_df = spark.range(4).selectExpr("id as source", "id + 1 as target")
    distances_df = graph.compute_shortest_distances(
        spark.range(5).selectExpr("id as origin", "id as node"), chain_edges_df
    )
    assert_same_rows(
        distances_df,
        [
            (origin, node, node - origin)
            for origin in range(5)
            for node in range(origin, 5)
        ],
    )


def test_archives_are_extracted_and_scanned_in_same_python_worker(spark, tmp_path):
    code = "function f(a) {\n  return a ? 1 : 2;\n}\n"
    members = [(f"top/a.{ext}", code) for ext in ("js", "ts", "md")] + [
        ("top/big.js", code + "\n" * 1_000_000)
    ]
    data_dir = write_tables(
        tmp_path,
        repo_archives=[(1, "o/r", "main", utc("2024-01-01"), build_zip(*members))],
    )
    archives_df = read_table(spark, data_dir, "repo_archives")
    with plans_run(spark) as plans:
        files_df = (
            downloads.create_metrics_reader(archives_df)
            .read_all(archives_df.drop("branch", "content"))
            .files
        )
    assert find_plan_nodes(plans, "MapInArrow") and not find_plan_nodes(
        plans, "ArrowEvalPython"
    )
    expected = [
        ("a.js", 2, 2),
        ("a.ts", None, 2),
        ("a.md", None, None),
        ("big.js", 2, None),
    ]
    assert_same_rows(
        files_df.select("path", "lines_of_code", "total_complexity"), expected
    )


def test_migration_savings_limit_shuffle_bytes_per_installed_release(
    spark, common_core
):
    rows = run_with_shuffle_limit(
        spark, security.native_migration_savings, common_core, 90 * INSTALL_COUNT
    )
    assert_same_rows(
        rows,
        [
            (repo, [tool], len(LEAVES) + 2, 0, len(IDS), 0)
            for repo, tool in zip(REPOS, TOOLS)
        ],
    )


def test_transitive_dependencies_defer_package_name_lookup(spark, common_core):
    rows = run_with_shuffle_limit(
        spark, security.transitive_dependencies, common_core, 50 * INSTALL_COUNT
    )
    shared_deps = [("core", 1), *((leaf, 2) for leaf in LEAVES)]
    installed = (
        (repo, *release)
        for repo, tool in zip(REPOS, TOOLS)
        for release in [(tool, 0), *shared_deps]
    )
    assert sorted(rows) == sorted(
        (repo, "runtime", package, "1.0.0", depth) for repo, package, depth in installed
    )


def test_direct_task_writes_produce_same_report_files_as_fallback_writer(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def export_report(output_dir):
        reports.build_report(spark, awkward_dir, output_dir)
        assert (output_dir / "tables/_SUCCESS").exists()
        return {
            part_file.parent.relative_to(output_dir): part_file.read_bytes()
            for part_file in output_dir.glob("tables/*/*/part-*")
        }

    direct_write_files = export_report(tmp_path / "a disk")
    assert direct_write_files and len(
        list(tmp_path.glob("a disk/tables/*/*/*"))
    ) == len(direct_write_files)
    monkeypatch.setattr(bundles, "mounted_path", lambda spark, path: None)
    assert export_report(tmp_path / "store") == direct_write_files


def test_severity_counts_avoid_shuffling_finding_names(spark, common_core):
    rows = run_with_shuffle_limit(
        spark, security.findings_by_severity, common_core, 100 * INSTALL_COUNT
    )
    assert [row[3:] for row in rows] == [(INSTALL_COUNT, len(REPOS), len(IDS))] * 8


def test_install_footprint_propagates_only_deltas(spark, tmp_path):
    rng = random.Random(5)
    packages = generate_names("package", 600)
    edges = [
        (source, "1", target, "1")
        for source in packages
        for target in rng.sample(packages, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        package_edges=edges,
        package_versions=[(name, "1") for name in packages],
    )
    exact_rows = to_tuples(run_sql(data_dir, "exact_install_footprint"))
    rows = run_with_shuffle_limit(
        spark,
        security.approx_install_footprint,
        data_dir,
        80 * sum(row[3] for row in exact_rows),
    )
    assert_same_rows(rows, exact_rows)


def test_vulnerability_rollup_limits_shuffle_bytes_per_finding(spark, common_core):
    rows = run_with_shuffle_limit(
        spark, security.vulnerability_rollup, common_core, 110 * INSTALL_COUNT
    )
    assert_same_rows(
        rows, [(repo, len(LEAVES), 0, len(LEAVES), sorted(IDS)) for repo in REPOS]
    )


def test_root_causes_are_compared_within_repo_partition(spark, common_core):
    rows = run_with_shuffle_limit(
        spark, security.vulnerable_root_causes, common_core, 100 * INSTALL_COUNT
    )
    assert_same_rows(
        rows, [(repo, tool, len(IDS), len(IDS), 2) for repo, tool in zip(REPOS, TOOLS)]
    )


def test_page_rank_avoids_broadcasts(spark):
    star_edges_df = spark.range(1, 21).selectExpr("id as source", "0L as target")
    with plans_run(spark) as plans:
        scores = dict(
            to_tuples(
                graph.compute_page_rank(spark.range(21).toDF("node"), star_edges_df)
            )
        )
    assert plans and not find_plan_nodes(plans, "BroadcastExchange")
    assert scores == pytest.approx({0: 18 / 38} | dict.fromkeys(range(1, 21), 1 / 38))


def test_migration_savings_avoid_shuffling_installed_releases(spark, popular_core):
    rows = run_with_shuffle_limit(
        spark, security.native_migration_savings, popular_core, 10 * LARGE_INSTALL_COUNT
    )
    assert_same_rows(
        rows,
        [
            (repo, [tool], len(LEAVES) + 2, 0, len(IDS), 0)
            for repo, tool in REPO_TOOL_PAIRS
        ],
    )


def test_transitive_dependencies_avoid_shuffling_installed_releases(
    spark, popular_core
):
    rows = run_with_shuffle_limit(
        spark, security.transitive_dependencies, popular_core, 10 * LARGE_INSTALL_COUNT
    )
    shared_deps = [("core", 1), *((leaf, 2) for leaf in LEAVES)]
    installed = (
        (repo, *release)
        for repo, tool in REPO_TOOL_PAIRS
        for release in [(tool, 0), *shared_deps]
    )
    assert sorted(rows) == sorted(
        (repo, "runtime", package, "1.0.0", depth) for repo, package, depth in installed
    )


def test_severity_counts_avoid_shuffling_findings(spark, popular_core):
    rows = run_with_shuffle_limit(
        spark, security.findings_by_severity, popular_core, 10 * LARGE_INSTALL_COUNT
    )
    assert [row[3:] for row in rows] == [
        (LARGE_INSTALL_COUNT, len(REPO_TOOL_PAIRS), len(IDS))
    ] * 8


def test_vulnerability_rollup_shuffles_advisory_ids_with_minimal_overhead(
    spark, popular_core
):
    rows = run_with_shuffle_limit(
        spark,
        security.vulnerability_rollup,
        popular_core,
        (len(IDS[0]) + 4) * LARGE_INSTALL_COUNT,
    )
    assert_same_rows(
        rows,
        [
            (repo, len(LEAVES), 0, len(LEAVES), sorted(IDS))
            for repo, _ in REPO_TOOL_PAIRS
        ],
    )


def test_root_causes_avoid_shuffling_findings(spark, popular_core):
    rows = run_with_shuffle_limit(
        spark, security.vulnerable_root_causes, popular_core, 10 * LARGE_INSTALL_COUNT
    )
    assert_same_rows(
        rows, [(repo, tool, len(IDS), len(IDS), 2) for repo, tool in REPO_TOOL_PAIRS]
    )
