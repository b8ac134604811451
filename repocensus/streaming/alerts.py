"""Streaming alerts from the feed of new, revised and withdrawn advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repocensus.operators import advisories, registry
from repocensus.operators.advisories import REVISION_ORDER
from repocensus.operators.skew import join_hot_keys
from repocensus.plans.dependencies import resolve_version_ranges
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.tables import stream_table
from repocensus.streaming.runner import AVAILABLE_NOW, Pace, run
from repocensus.workspace import materialize, resolve_output_folder

__all__ = ["stream_advisory_alerts"]


def stream_advisory_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``alerts``: the direct dependencies affected by the latest revision of each advisory.

    A revision replaces all alerts for its advisory. It also writes a sentinel row with a null repository, so stale
    revisions are detected even when the advisory has no active alerts. Manifests are read once, at job startup.
    """
    schema = """advisory_id string, repo string, package string, version string, update_id bigint, severity string,
                modified_at timestamp"""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/alerts",
        schema,
        ("advisory_id",),
    )
    direct_deps_df = materialize(
        registry.get_direct_releases(resolve_version_ranges(spark, data_dir), "repo")
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        revisions_df = table.newer_than_stored(
            advisories.get_latest_revisions(updates_df), REVISION_ORDER
        )
        meta_df = revisions_df.select("advisory_id", "severity", *REVISION_ORDER)
        alerts_df = advisories.findings(
            direct_deps_df, advisories.explode_revision_ranges(revisions_df)
        )
        table.replace(
            meta_df.unionByName(
                join_hot_keys(alerts_df, meta_df, ["advisory_id"]),
                allowMissingColumns=True,
            )
        )

    run(
        stream_table(spark, data_dir, "advisory_updates", trigger.files_per_batch),
        process_batch,
        table.path,
        trigger,
    )
    return table.read().filter("repo is not null").drop("modified_at")
