"""Validate study records from past audits and derive the current state of each repository."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from repocensus.functions import advisory_ids
from repocensus.functions.numbers import finite_or_null, is_negative, truncate_to_bigint
from repocensus.functions.times import utc_month
from repocensus.operators.ordering import latest

RECORD_ORDER = ("audited_at", "record_id")
COUNT_COLUMNS = ("dependencies", "dev_dependencies", "vulnerable_deps")
METRIC_COLUMNS = (
    "stars",
    "forks",
    *COUNT_COLUMNS,
    "size_kb",
    "lines_of_code",
    "avg_complexity",
)
ID_COLUMNS = ("cves_array", "cves")
CLEAN_COLUMNS = (
    "stars",
    "forks",
    *COUNT_COLUMNS,
    "ids",
    "size_kb",
    "lines_of_code",
    "avg_complexity",
)

# 2^14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
REPO_SKETCH_BITS = 14


def listed_ids() -> Column:
    """Parse a record's advisory ids, preserving their order and any duplicates."""
    return advisory_ids.parse_ids(*map(col, ID_COLUMNS))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records.

    Batch input is deduplicated on whole rows, which allows hash aggregation where deduplicating by id would sort.
    Streaming input is deduplicated on ``record_id`` so that only ids are kept in state.
    """
    return (
        records.dropDuplicates(["record_id"])
        if records.isStreaming
        else records.distinct()
    )


def select_raw_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Select the identifying columns and the raw source columns for the given clean columns."""
    raw_columns = (
        source
        for name in columns
        for source in (ID_COLUMNS if name == "ids" else [name])
    )
    return records.select("record_id", "repo", "audited_at", *raw_columns)


def accepted(records: DataFrame) -> DataFrame:
    return records.filter("repo is not null")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records with a null ``repo``, keeping their raw values."""
    return records.filter("repo is null").withColumn("problem", lit("no repository"))


def _valid_metric_or_null(name: str) -> Column:
    if name in COUNT_COLUMNS:
        return when(~is_negative(name), truncate_to_bigint(col(name)))
    return when(col(name) >= 0, finite_or_null(name))


def typed(records: DataFrame) -> DataFrame:
    """Parse ``select_raw_columns`` output into typed metrics and sorted, distinct ``ids``.

    Missing or invalid metrics become null, never 0.
    """
    converted = {
        name: _valid_metric_or_null(name)
        for name in records.columns
        if name in METRIC_COLUMNS
    }
    if "cves" in records.columns:
        converted["cves"] = advisory_ids.sorted_distinct_ids(listed_ids())
    return (
        records.withColumns(converted)
        .withColumnRenamed("cves", "ids")
        .drop("cves_array")
    )


def clean_records(
    records: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the accepted records, deduplicated and typed. All statistics are based on these."""
    return typed(deduplicate_records(select_raw_columns(accepted(records), *columns)))


def get_latest_records(
    records: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS, **periods: Column
) -> DataFrame:
    """Return the latest clean record per repository and any given ``periods``. Only those records are parsed."""
    candidates = select_raw_columns(accepted(records), *columns).withColumns(periods)
    return typed(latest(candidates, ["repo", *periods], RECORD_ORDER))


def get_current_state(
    records: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return each repository's latest clean record, with ``ids`` replaced by an ``advisories`` count."""
    select_exprs = (
        "bigint(size(ids)) as advisories" if name == "ids" else name for name in columns
    )
    return get_latest_records(records, columns).selectExpr(
        "repo", "record_id", "audited_at", *select_exprs
    )


def value_quality(records: DataFrame) -> DataFrame:
    """Count the records with missing and invalid values for each metric."""
    checks = (
        when(isnull(name), "missing").when(
            isnull(_valid_metric_or_null(name)), "invalid"
        )
        for name in METRIC_COLUMNS
    )
    check_results = (
        records.select("record_id", *checks)
        .toDF("record_id", *METRIC_COLUMNS)
        .distinct()
    )
    counts = (
        expr(
            f"""struct('{name}' as column_name, count_if({name} = 'missing') as missing,
                          count_if({name} = 'invalid') as invalid)"""
        )
        for name in METRIC_COLUMNS
    )
    return check_results.agg(array(*counts).alias("counts")).select(inline("counts"))


def explode_advisory_ids(typed_records: DataFrame) -> DataFrame:
    """Explode each typed record into one row per ``advisory_id``."""
    # Exploding the column directly would make Spark infer a filter on it, which parses every list two more times.
    return typed_records.withColumn("advisory_id", explode(array_compact("ids"))).drop(
        "ids"
    )


def build_id_dimension(records: DataFrame) -> DataFrame:
    """Build a dimension table of reported ids with their scheme, year, and record and repository counts."""
    counts_by_id = (
        explode_advisory_ids(
            typed(deduplicate_records(select_raw_columns(records, "ids")))
        )
        .groupBy("advisory_id", "repo")
        .count()
        .groupBy("advisory_id")
        .agg(F.sum("count").alias("records"), count("repo").alias("repos"))
    )
    advisory_id = col("advisory_id")
    return counts_by_id.select(
        "advisory_id",
        advisory_ids.id_scheme(advisory_id).alias("scheme"),
        advisory_ids.cve_year(advisory_id).alias("year"),
        "records",
        "repos",
    )


def _repo_sketch(condition: Column | None = None) -> Column:
    # Hash first so that empty names are counted; the sketch skips empty strings.
    repo_hash = xxhash64("repo")
    return hll_sketch_agg(
        repo_hash if condition is None else when(condition, repo_hash), REPO_SKETCH_BITS
    )


def estimate_advisory_reach(cleaned_records: DataFrame) -> DataFrame:
    """Return the exact record count and approximate distinct repository count for each advisory id."""
    return (
        explode_advisory_ids(cleaned_records)
        .groupBy("advisory_id")
        .agg(
            count("*").alias("records"),
            hll_sketch_estimate(_repo_sketch()).alias("approx_repos"),
        )
    )


def monthly_sketches(cleaned_records: DataFrame) -> DataFrame:
    """Return the record count and mergeable HLL sketches of audited and exposed repositories per UTC month."""
    return cleaned_records.groupBy(utc_month("audited_at").alias("month")).agg(
        count("*").alias("records"),
        _repo_sketch().alias("repos"),
        _repo_sketch(size("ids") > 0).alias("exposed_repos"),
    )


def estimate_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up ``monthly_sketches`` output into monthly, yearly and all-time estimates."""
    periods_sql = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) as period"
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("repos")).alias("approx_repos"),
            hll_sketch_estimate(hll_union_agg("exposed_repos")).alias(
                "approx_exposed_repos"
            ),
        )
    )
