"""Jobs that validate historical audit records and track repositories over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from repocensus.functions.times import timestamp_literal
from repocensus.operators import advisories, audits, history
from repocensus.operators.skew import join_hot_keys
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.sinks import write_table, write_tables
from repocensus.sources.tables import read_table
from repocensus.workspace import resolve_output_folder

__all__ = [
    "alias_adjusted_exposure",
    "approx_advisory_reach",
    "approx_exposed_repos_rollup",
    "audit_history_merge",
    "audit_records_clean",
    "classify_advisory_id",
    "dependency_reduction_effect",
    "exposure_episodes",
    "exposure_trend_monthly",
    "latest_audits",
    "remediation_curve",
    "snapshot_diff",
]


def _read_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_records")


def _read_clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.clean_records(_read_audit_records(spark, data_dir), ["ids"])


def audit_records_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and cast the raw study records, distinguishing missing values from zeros.

    Writes ``clean_records``, ``quarantine`` with the rejected records in their raw form, and ``value_quality``.
    """
    records_df = _read_audit_records(spark, data_dir)
    clean_df, rejected_df, _ = write_tables(
        resolve_output_folder(spark, out_dir),
        clean_records=audits.clean_records(records_df),
        quarantine=audits.deduplicate_records(audits.get_rejected_records(records_df)),
        value_quality=audits.value_quality(records_df),
    )
    combined_df = clean_df.union(
        audits.typed(audits.select_raw_columns(rejected_df, *audits.CLEAN_COLUMNS))
    )
    return combined_df.withColumn("accepted", isnotnull("repo"))


def classify_advisory_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported advisory id with its scheme, its year and how widely it is reported."""
    return audits.build_id_dimension(_read_audit_records(spark, data_dir))


def alias_adjusted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vulnerabilities in each repository's latest audit, deduplicating CVE and GHSA aliases."""
    alias_groups_df = advisories.build_alias_groups(
        read_table(spark, data_dir, "advisories")
    )
    return advisories.count_distinct_vulnerabilities(
        audits.get_latest_records(_read_audit_records(spark, data_dir), ["ids"]),
        alias_groups_df,
    )


def get_latest_audits_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = """repo string, record_id bigint, audited_at timestamp, stars bigint, forks bigint, dependencies bigint,
                dev_dependencies bigint, vulnerable_deps bigint, advisories bigint, size_kb bigint,
                lines_of_code bigint, avg_complexity double"""
    return KeyedTable(spark, f"{out_dir}/latest_audits", schema, ("repo",))


def latest_audits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch into the table holding the latest record for each repository.

    Maintains ``latest_audits``. Batches may arrive out of order or be replayed.
    """
    target_table = get_latest_audits_table(spark, resolve_output_folder(spark, out_dir))
    target_table.upsert(
        audits.get_current_state(_read_audit_records(spark, data_dir)),
        audits.RECORD_ORDER,
    )
    return target_table.read()


def get_history_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = """repo string, record_id bigint, dependencies bigint, vulnerable_deps bigint, ids array<string>,
                valid_from timestamp, valid_to timestamp, audits bigint"""
    return KeyedTable(spark, f"{out_dir}/history", schema, ("repo",))


def _get_audited_states_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = """record_id bigint, repo string, audited_at timestamp, dependencies bigint, vulnerable_deps bigint,
                ids array<string>"""
    return KeyedTable(spark, f"{out_dir}/audited_states", schema, ("record_id",))


def merge_into_history(batch_df: DataFrame, out_dir: str) -> None:
    """Merge raw records into the stored history, rebuilding only the affected repositories.

    A late-arriving record can split an existing validity period, so the state of every record is stored too.
    Both steps are idempotent, so a merge that fails between them is safe to retry.
    """
    spark = batch_df.sparkSession
    states_table = _get_audited_states_table(spark, out_dir)
    is_initial_load = not states_table.exists()
    new_states_df = states_table.replace(
        audits.clean_records(batch_df, history.STATE_COLUMNS)
    )
    affected_repos_df = new_states_df.select("repo").distinct()
    affected_states_df = (
        new_states_df
        if is_initial_load
        else join_hot_keys(
            states_table.read(), affected_repos_df, ["repo"], "left_semi"
        )
    )
    get_history_table(spark, out_dir).replace(
        history.build_validity_periods(affected_states_df)
    )


def audit_history_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    received_since: str = "2024-07-01",
) -> DataFrame:
    """Maintain an SCD Type 2 history of each repository's dependencies and advisories, handling late-arriving records.

    Merges records received since ``received_since`` into ``history``. The first run backfills the earlier records.
    """
    resolved_out_dir = resolve_output_folder(spark, out_dir)
    records_df = _read_audit_records(spark, data_dir)
    is_new = col("received_at") >= timestamp_literal(received_since)
    if not get_history_table(spark, resolved_out_dir).exists():
        merge_into_history(records_df.filter(~is_new), resolved_out_dir)
    merge_into_history(records_df.filter(is_new), resolved_out_dir)
    return get_history_table(spark, resolved_out_dir).read()


def snapshot_diff(
    spark: SparkSession, data_dir: str, cut_off: str = "2024-01-01"
) -> DataFrame:
    """Compare each repository's metrics and advisories before and after a cutoff time."""
    return history.snapshot_diff(
        _read_audit_records(spark, data_dir), timestamp_literal(cut_off)
    )


def exposure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each repository was exposed to each advisory."""
    return history.exposure_episodes(_read_audit_records(spark, data_dir))


def remediation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly remediation curve for each advisory severity."""
    severities_df = advisories.get_max_severities_with_aliases(
        read_table(spark, data_dir, "advisories")
    )
    return history.remediation_curve(
        _read_audit_records(spark, data_dir), severities_df
    )


def exposure_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly exposure across all repositories, forward-filling each one's last known state."""
    return history.compute_monthly_trend(_read_audit_records(spark, data_dir))


def dependency_reduction_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how advisories, size and complexity change when repositories drop, keep or add dependencies."""
    return history.compute_reduction_effect(_read_audit_records(spark, data_dir))


def approx_advisory_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many repositories have ever reported each advisory."""
    return audits.estimate_advisory_reach(_read_clean_ids(spark, data_dir))


def approx_exposed_repos_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of audited and exposed repositories by month, by year and overall.

    Writes ``monthly_sketches`` and rolls up the longer periods from those sketches alone.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/monthly_sketches"
    return audits.estimate_by_period(
        write_table(audits.monthly_sketches(_read_clean_ids(spark, data_dir)), path)
    )
