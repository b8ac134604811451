"""Track repository changes across audits. Inputs named ``records`` are raw study records.

Records can be heavily skewed by repository, so a repository's history is never processed in a single task: it is
either range-partitioned or pre-aggregated to a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    product,
    sequence,
    size,
    struct,
    when,
)

from repocensus.functions.times import days_between, utc_month
from repocensus.operators import audits
from repocensus.operators.audits import RECORD_ORDER
from repocensus.operators.ordering import (
    PARTITION_ID_COLUMN,
    with_sequence_position,
    partition_by_range,
)
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize_observed

STATE_COLUMNS = ("dependencies", "vulnerable_deps", "ids")
_COMPARED_METRICS = (
    "dependencies",
    "vulnerable_deps",
    "lines_of_code",
    "size_kb",
    "avg_complexity",
)


def _clean_and_partition(records: DataFrame, *columns: str) -> DataFrame:
    deduplicated = audits.deduplicate_records(
        audits.select_raw_columns(audits.accepted(records), *columns)
    )
    return partition_by_range(deduplicated, "repo", *RECORD_ORDER, then=audits.typed)


def _merge_adjacent_runs(segments: DataFrame, group_column: str) -> DataFrame:
    """Merge adjacent run segments that share a repository, label and ``group_column`` value.

    Uses the gaps-and-islands technique: the difference between a segment's position and the number of audits in
    preceding segments is constant within a run, so it serves as the run ID.
    """
    cumulative_audits = F.sum("audits").over(
        Window.partitionBy("repo", group_column, "label").orderBy("position")
    )
    return (
        segments.withColumn("run", col("position") + col("audits") - cumulative_audits)
        .groupBy("repo", group_column, "label", "run")
        .agg(
            expr("min(position) as position"),
            expr("bool_or(at_cut) as at_cut"),
            expr("min_by(first_record_id, position) as first_record_id"),
            expr("min(opened_at) as opened_at"),
            expr("max(last_seen_at) as last_seen_at"),
            expr("sum(audits) as audits"),
            expr("max_by(closed_at, position) as closed_at"),
        )
        .drop(group_column, "run")
    )


def _find_consecutive_runs(partitioned: DataFrame, labels: Column) -> DataFrame:
    """Return one row per maximal run of a repository's consecutive records with the same ``label``.

    Runs are first found within each partition. Only those at a partition boundary, at most two per partition and
    label, are then merged across partitions.
    """
    position = col("position")
    window = Window.partitionBy("repo", PARTITION_ID_COLUMN)
    is_boundary = (position == F.min(position).over(window)) | (
        position == F.max(position).over(window)
    )
    single_record_runs = (
        with_sequence_position(
            partitioned, ["repo"], RECORD_ORDER, following=col("audited_at")
        )
        .withColumns(
            {"at_cut": is_boundary, "audits": lit(1), "last_seen_at": col("audited_at")}
        )
        .withColumn("label", explode(labels))
        .withColumnsRenamed(
            {
                "record_id": "first_record_id",
                "audited_at": "opened_at",
                "following": "closed_at",
            }
        )
    )
    segments = _merge_adjacent_runs(single_record_runs, PARTITION_ID_COLUMN).withColumn(
        "alone", when(~col("at_cut"), position)
    )
    return _merge_adjacent_runs(segments, "alone").drop("position", "at_cut")


def build_validity_periods(clean_records: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods for each repository's counts and advisories. The latest period is open-ended."""
    return _find_consecutive_runs(
        partition_by_range(clean_records, "repo", *RECORD_ORDER),
        array(struct(*STATE_COLUMNS)),
    ).selectExpr(
        "repo",
        "first_record_id as record_id",
        "label.*",
        "opened_at as valid_from",
        "closed_at as valid_to",
        "audits",
    )


def _find_advisory_episodes(records: DataFrame) -> DataFrame:
    return _find_consecutive_runs(
        _clean_and_partition(records, "ids"), col("ids")
    ).withColumnRenamed("label", "advisory_id")


def exposure_episodes(records: DataFrame) -> DataFrame:
    """Return the intervals during which a repository reported an advisory in every audit."""
    return (
        _find_advisory_episodes(records)
        .drop("last_seen_at")
        .withColumn("days_open", days_between("opened_at", "closed_at"))
    )


def remediation_curve(records: DataFrame, severities: DataFrame) -> DataFrame:
    """Estimate the fraction of exposure episodes ``still_open`` at the end of each week since opening, by severity.

    Uses the Kaplan-Meier estimator (1958): an episode still open at the last audit is right-censored and counts as
    at risk until then, whereas a mean over closed episodes would ignore it. The windows hold one row per week.
    """
    episodes = join_hot_keys(
        _find_advisory_episodes(records), severities, ["advisory_id"], "left"
    ).fillna({"severity": "unknown"})
    week = (
        floor(days_between("opened_at", coalesce("closed_at", "last_seen_at")) / 7) + 1
    )
    weekly_counts = episodes.groupBy("severity", week.alias("week")).agg(
        count("*").alias("ending"), count("closed_at").alias("closed")
    )
    severity_window = Window.partitionBy("severity")
    survival = product(1 - col("closed") / col("at_risk")).over(
        severity_window.orderBy("week")
    )
    weekly_counts = weekly_counts.withColumn(
        "at_risk", F.sum("ending").over(severity_window.orderBy(desc("week")))
    )
    return weekly_counts.select(
        "severity", "week", "at_risk", "closed", survival.alias("still_open")
    )


def compute_reduction_effect(records: DataFrame) -> DataFrame:
    """Compute mean deltas between consecutive audits, grouped by the direction of the dependency count change."""
    metrics = expr(
        "struct(dependencies, size(ids) as advisories, lines_of_code, avg_complexity)"
    )
    partitioned = _clean_and_partition(
        records, "dependencies", "ids", "lines_of_code", "avg_complexity"
    )
    pairs = with_sequence_position(
        partitioned.withColumn("earlier", metrics),
        ["repo"],
        RECORD_ORDER,
        following=col("earlier"),
    )
    deltas = pairs.selectExpr(
        "repo",
        *(
            f"following.{name} - earlier.{name} as {name}"
            for name in (
                "dependencies",
                "advisories",
                "lines_of_code",
                "avg_complexity",
            )
        ),
    )
    direction = "case when dependencies < 0 then 'reduced' when dependencies = 0 then 'same' else 'grown' end"
    return (
        deltas.filter("dependencies is not null")
        .groupBy(expr(direction).alias("direction"))
        .agg(
            expr("count(*) as pairs"),
            expr("count(distinct repo) as repos"),
            expr("count_if(advisories < 0) as fewer_advisories"),
            expr("avg(advisories) as mean_advisories_delta"),
            expr("avg(lines_of_code) as mean_lines_delta"),
            expr("avg(avg_complexity) as mean_complexity_delta"),
        )
    )


def snapshot_diff(records: DataFrame, cutoff: Column) -> DataFrame:
    """Compare each repository's latest record before the cutoff with its latest record at or after it."""
    compared_columns = (*_COMPARED_METRICS, "ids")
    latest_records = audits.get_latest_records(
        records, compared_columns, is_before=col("audited_at") < cutoff
    )
    record = struct(*compared_columns)
    is_before = col("is_before")
    snapshots = latest_records.groupBy("repo").agg(
        F.max(when(is_before, record)).alias("before"),
        F.max(when(~is_before, record)).alias("after"),
    )
    return snapshots.selectExpr(
        "repo",
        "case when before is null then 'after_only' when after is null then 'before_only' else 'both' end as status",
        *(
            f"after.{name} - before.{name} as {name}_delta"
            for name in _COMPARED_METRICS
        ),
        "array_except(after.ids, before.ids) as ids_added",
        "array_except(before.ids, after.ids) as ids_removed",
    )


def compute_monthly_trend(records: DataFrame) -> DataFrame:
    """Compute total exposure per UTC month, using each repository's last known state.

    States are aggregated by validity interval before being forward-filled, so that step scales with the date
    range rather than the number of repositories.
    """
    next_start_month = lead("since").over(Window.partitionBy("repo").orderBy("since"))
    states = (
        audits.get_latest_records(
            records, ["dependencies", "ids"], since=utc_month("audited_at")
        )
        .withColumn("advisories", size("ids"))
        .withColumn("until", add_months(next_start_month, -1))
    )
    intervals = states.groupBy("since", "until").agg(
        expr("count(*) as repos"),
        expr("count_if(advisories > 0) as exposed"),
        expr("sum(advisories) as advisories"),
        expr("sum(double(dependencies)) as dependencies"),
        expr("count(dependencies) as with_dependencies"),
    )
    intervals, bounds = materialize_observed(
        intervals, last=F.max("since").cast("string")
    )
    end_month = coalesce("until", lit(bounds["last"]).cast("date"))
    return (
        intervals.withColumn(
            "month", explode(sequence("since", end_month, expr("interval 1 month")))
        )
        .groupBy("month")
        .agg(
            expr("sum(repos) as repos"),
            expr("sum(if(since = month, repos, 0)) as audited_repos"),
            expr("sum(exposed) as exposed_repos"),
            expr("sum(advisories) as open_advisories"),
            expr(
                "try_divide(sum(dependencies), sum(with_dependencies)) as avg_dependencies"
            ),
        )
    )
