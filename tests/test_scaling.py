"""Tests for cluster scalability: skew handling, efficient query plans and state kept in shared storage."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from repocensus import workspace
from repocensus.jobs import discover_jobs
from repocensus.operators import audits, catalog, code_metrics, ordering, skew
from repocensus.operators.skew import join_hot_keys
from repocensus.sources import keyed_table, tables
from repocensus.sources.tables import read_table
from tests.helpers import (
    LARGE_DATA_CONF,
    SKEWED_DATA_CONF,
    assert_same_rows,
    plans_run,
    settings,
    run_concurrently,
    find_plan_nodes,
    to_tuples,
)


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_range_partitioning_splits_hot_key_and_preserves_sequence_order(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", f"k{n % 40}"]), n, rng.choice([n, *[None] * 300]))
        for n in range(3_000)
    ]
    with settings(spark, LARGE_DATA_CONF):
        partitioned_df = ordering.partition_by_range(
            spark.createDataFrame(rows, "key string, at int, value int"), "key", "at"
        )
        result = to_tuples(
            ordering.with_sequence_position(
                partitioned_df, ["key"], ["at"], following=col("value")
            )
        )
    assert (
        max(
            Counter(
                (key, partition_id) for key, _, _, partition_id, _, _ in result
            ).values()
        )
        < len(rows) / 5
    )
    for key, row_index, _, _, position, next_value in result:
        assert position == sum(row[0] == key for row in rows[:row_index])
        assert next_value == next(
            (
                row[2]
                for row in rows[row_index + 1 :]
                if row[0] == key and row[2] is not None
            ),
            None,
        )


def test_global_rank_avoids_single_partition(spark):
    with settings(spark, LARGE_DATA_CONF):
        counts_df = spark.range(1_000).withColumn("copies", lit(3))
        ranked_df = ordering.with_global_rank(
            counts_df, ordering.descending_sort_key("id"), "copies"
        )
        assert_same_rows(ranked_df, [(n, 3, 3 * (999 - n) + 1) for n in range(1_000)])
    assert "SinglePartition" not in get_executed_plan(ranked_df)


def test_rank_top_n_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        ordering.rank_top_n(spark.range(3), col("id"), -1)


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) payload"
    )
    with settings(spark, SKEWED_DATA_CONF):
        totals_df = join_hot_keys(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).agg(F.sum("count"), F.max("payload"))
        assert totals_df.collect()[0][0] == 66_667**2 + 133_333
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("pushed", "broadcast", "in_plan"),
    [
        (5, 500, r"PushedFilters: \[In\(repo"),
        (1, 500, "BroadcastHashJoin"),
        (1, 1, "LeftSemi"),
    ],
)
def test_all_pruning_strategies_return_same_rows(
    spark, awkward_dir, monkeypatch, pushed, broadcast, in_plan
):
    monkeypatch.setattr(catalog, "MAX_PUSHED_NAMES", pushed)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast)
    files = read_table(spark, awkward_dir, "repo_files")
    pruned_df = catalog.filter_by_repos(
        files, spark.createDataFrame([("a/one",), ("b/two",)], "repo string")
    )
    assert re.search(in_plan, get_executed_plan(pruned_df))
    assert_same_rows(pruned_df, files.filter("repo in ('a/one', 'b/two')"))


def test_scope_filter_precedes_analysis_at_any_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    files, scopes = (
        read_table(spark, awkward_dir, name) for name in ("repo_files", "repo_scopes")
    )
    below_threshold_df = code_metrics.compute_scoped_file_metrics(files, scopes)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    above_threshold_df = code_metrics.compute_scoped_file_metrics(files, scopes)
    assert [
        "Join" in get_executed_plan(df).split("ArrowEvalPython")[0]
        for df in (below_threshold_df, above_threshold_df)
    ] == [False, False]
    assert_same_rows(below_threshold_df, above_threshold_df)


def test_large_keyed_table_is_read_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_BYTES", 0)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ("id",)
    )
    table.overwrite(spark.range(3).withColumn("version", lit(1)))
    table.replace(spark.range(1).withColumn("version", lit(2)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "BroadcastHashJoin" in get_executed_plan(table.read())
        assert_same_rows(table.read(), [(0, 2), (1, 1), (2, 1)])
        incoming_df = spark.range(4).withColumn("version", lit(2))
        assert_same_rows(
            table.newer_than_stored(incoming_df, ["version"]), [(1, 2), (2, 2), (3, 2)]
        )


@pytest.mark.parametrize(
    ("job", "python_stages"),
    [
        ("scoped_repo_metrics", 1),
        ("monorepo_package_metrics", 1),
        ("code_area_breakdown", 1),
        ("library_usage", 1),
        ("native_api_adoption", 1),
        ("report_vuln_by_repo", 1),
        ("repo_physical_lines", 0),
        ("resolve_version_ranges", 0),
        ("cves_exploded", 0),
        ("snapshot_diff", 0),
        ("popularity_maturity_exposure", 0),
    ],
)
def test_jobs_use_at_most_one_python_udf_stage(spark, sample_dir, job, python_stages):
    with plans_run(spark) as captured_plans:
        plan = get_executed_plan(discover_jobs()[job](spark, sample_dir))
    executed_plans = [
        text.partition("\n\n")[0].partition("== Initial Plan ==")[0]
        for text in captured_plans
    ]
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", "".join([*executed_plans, plan])))
        == python_stages
    )
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin",
        "".join([*executed_plans, plan]),
    )


def test_archive_content_is_never_shuffled(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(tables, "spread_if_small", lambda table, path: table)
    jobs = [
        "measure_archives",
        "source_tree_merge",
        "summary_incremental_refresh",
        "dependency_changes",
    ]
    jobs += ["native_migration_effect", "stream_repo_metrics"]
    options = {"measure_archives": {"steps": 1}}
    with settings(spark, LARGE_DATA_CONF), plans_run(spark) as plans:
        futures = run_concurrently(
            lambda job: discover_jobs()[job](spark, sample_dir, **options.get(job, {})),
            jobs,
        )
    assert not [future.exception() for future in futures.values() if future.exception()]
    extraction_plans = [plan for plan in plans if "MapInArrow" in plan]
    assert len(extraction_plans) >= len(jobs)
    for plan in extraction_plans:
        archive_columns = {
            re.search(r"content#\d+\b", node)[0]
            for node in find_plan_nodes([plan], "MapInArrow")
        }
        assert not archive_columns & set(
            re.findall(r"content#\d+", "".join(find_plan_nodes([plan], "Exchange")))
        )


def test_candidate_result_files_are_compared_without_records_column(spark, sample_dir):
    with settings(spark, LARGE_DATA_CONF), plans_run(spark) as plans:
        discover_jobs()["report_vuln_by_repo"](spark, sample_dir).collect()
    assert find_plan_nodes(plans, "Window") and "records" not in "".join(
        find_plan_nodes(plans, r"(?:Window|\w+Aggregate)")
    )


def test_streaming_deduplication_avoids_python_udfs(spark, sample_dir):
    records = audits.deduplicate_records(
        tables.stream_table(spark, sample_dir, "audit_records", 1)
    )
    assert "Arrow" not in records._jdf.queryExecution().logical().toString()


@pytest.mark.parametrize("job", ["top_repos_by_stars", "complexity_hotspots"])
def test_top_n_per_group_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(discover_jobs()[job](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    ["filter_source_files", "filter_manifests", "scope_to_path", "select_repo_files"],
)
def test_file_listings_prune_content_column(spark, sample_dir, job):
    assert "content" not in get_executed_plan(discover_jobs()[job](spark, sample_dir))


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
