"""Streaming jobs that maintain tables from audit records, handling late and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from repocensus.functions.times import utc_day
from repocensus.operators import audits, vulnerability_report
from repocensus.operators.audits import RECORD_ORDER
from repocensus.operators.ordering import latest
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.tables import stream_table
from repocensus.streaming.runner import AVAILABLE_NOW, Pace, quarantine, run
from repocensus.workspace import resolve_output_folder

__all__ = [
    "stream_daily_exposure",
    "stream_first_sightings",
    "stream_latest_vuln_by_repo",
]


def _stream_audit_records(
    spark: SparkSession, data_dir: str, trigger: Pace
) -> DataFrame:
    return stream_table(spark, data_dir, "audit_records", trigger.files_per_batch)


def stream_latest_vuln_by_repo(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``latest_vuln_by_repo``: each repository's vulnerability counts from its latest audit record."""
    schema = """repo string, record_id bigint, audited_at timestamp, dependencies bigint, vulnerable_deps bigint,
                vuln_ratio double"""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/latest_vuln_by_repo",
        schema,
        ("repo",),
    )

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        quarantine(audits.get_rejected_records(records_df), table.path, batch_id)
        summary_df = vulnerability_report.summarize(
            audits.accepted(records_df), RECORD_ORDER
        )
        table.upsert(latest(summary_df, ["repo"], RECORD_ORDER), RECORD_ORDER)

    run(
        _stream_audit_records(spark, data_dir, trigger),
        process_batch,
        table.path,
        trigger,
    )
    return table.read()


def stream_daily_exposure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily_exposure``: audit and reported advisory counts per UTC day, updated as late records arrive."""
    schema = "day date, audits bigint, exposed_audits bigint, advisories bigint, max_vulnerable_deps bigint"
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/daily_exposure",
        schema,
        ("day",),
    )
    daily_df = (
        audits.clean_records(
            _stream_audit_records(spark, data_dir, trigger), ["ids", "vulnerable_deps"]
        )
        .select(
            utc_day("audited_at").alias("day"),
            size("ids").alias("advisories"),
            "vulnerable_deps",
        )
        .groupBy("day")
        .agg(
            expr("count(*) as audits"),
            expr("count_if(advisories > 0) as exposed_audits"),
            expr("sum(advisories) as advisories"),
            expr("max(vulnerable_deps) as max_vulnerable_deps"),
        )
    )
    run(daily_df, lambda batch_df, _: table.replace(batch_df), table.path, trigger)
    return table.read()


def stream_first_sightings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``sightings``: when each advisory was first and last reported in each repository."""
    schema = "repo string, advisory_id string, first_seen_at timestamp, last_seen_at timestamp, audits bigint"
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/sightings",
        schema,
        ("repo", "advisory_id"),
    )
    sightings_df = (
        audits.explode_advisory_ids(
            audits.clean_records(
                _stream_audit_records(spark, data_dir, trigger), ["ids"]
            )
        )
        .groupBy("repo", "advisory_id")
        .agg(
            expr("min(audited_at) as first_seen_at"),
            expr("max(audited_at) as last_seen_at"),
            expr("count(*) as audits"),
        )
    )
    run(sightings_df, lambda batch_df, _: table.replace(batch_df), table.path, trigger)
    return table.read()
