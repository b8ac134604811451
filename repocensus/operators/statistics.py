"""Study statistics. ``current_df`` is always the output of ``audits.get_current_state``: one row per repository."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from repocensus.functions.numbers import variance
from repocensus.functions.times import days_between
from repocensus.operators.ordering import with_sequence_position, partition_by_range
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize

CORRELATION_PAIRS = (
    ("dependencies", "vulnerable_deps"),
    ("dependencies", "advisories"),
    ("dependencies", "stars"),
    ("dependencies", "avg_complexity"),
    ("dependencies", "lines_of_code"),
    ("dev_dependencies", "vulnerable_deps"),
    ("dev_dependencies", "stars"),
    ("stars", "vulnerable_deps"),
)
SUMMED_METRICS = ("avg_complexity", "lines_of_code", "size_kb", "dependencies")

# Lower bound -> label.
STAR_BUCKETS = {0: "0-99", 100: "100-999", 1_000: "1000-9999", 10_000: "10000+"}
AGE_BUCKETS = {0: "0-2", 3: "3-5", 6: "6+"}
DAYS_PER_YEAR = 365


def _exposure_aggregates() -> list[Column]:
    return [
        expr("count(*) as repos"),
        expr("count_if(advisories > 0) as exposed_repos"),
        expr("avg(advisories) as avg_cves"),
    ]


def aggregate_exposure_by_dependencies(current_df: DataFrame) -> DataFrame:
    """Aggregate exposure by dependency count, excluding null counts."""
    return (
        current_df.dropna(subset=["dependencies"])
        .groupBy("dependencies")
        .agg(*_exposure_aggregates())
    )


def sum_metrics_by_repo(clean_df: DataFrame) -> DataFrame:
    """Sum complexity, lines of code, size and dependencies over all records of each repository."""
    sums = (F.sum(name).alias(f"sum_{name}") for name in SUMMED_METRICS)
    return clean_df.groupBy("repo").agg(count("*").alias("records"), *sums)


def with_age(records_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add the repository's ``age_years`` at the time of the audit; null if unknown or negative."""
    joined_df = join_hot_keys(
        records_df,
        catalog_df.selectExpr("full_name as repo", "created_at"),
        ["repo"],
        "left",
    )
    age = days_between("created_at", "audited_at") / DAYS_PER_YEAR
    return joined_df.select(*records_df.columns, when(age >= 0, age).alias("age_years"))


def _bucketize(column_name: str, buckets: dict[int, str]) -> Column:
    cases = (
        when(col(column_name) >= lower_bound, label)
        for lower_bound, label in sorted(buckets.items(), reverse=True)
    )
    return coalesce(*cases, lit("unknown"))


def aggregate_exposure_by_popularity_and_age(
    current_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Aggregate exposure by star and age bucket, labeling subtotals as 'all'."""
    bucket_columns = {
        "star_band": _bucketize("stars", STAR_BUCKETS),
        "age_band": _bucketize("age_years", AGE_BUCKETS),
    }
    return (
        with_age(current_df, catalog_df)
        .withColumns(bucket_columns)
        .cube(*bucket_columns)
        .agg(*_exposure_aggregates(), avg("dependencies").alias("avg_dependencies"))
        .fillna("all", list(bucket_columns))
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant, where Spark's ``corr`` would raise."""
    return try_divide(covar_pop(x, y), sqrt(variance(x) * variance(y)))


def compute_correlations(
    current_df: DataFrame, pairs: Sequence[tuple[str, str]] = CORRELATION_PAIRS
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, over the rows where both are non-null.

    Ranks are computed from the counts of distinct values, so a heavily repeated value takes only one row to rank.
    """
    stack_args = ", ".join(
        f"{pair_id}, double({x}), double({y})" for pair_id, (x, y) in enumerate(pairs)
    )
    points_df = materialize(
        current_df.selectExpr(
            f"stack({len(pairs)}, {stack_args}) as (pair, x, y)"
        ).dropna()
    )
    value_counts_df = (
        points_df.unpivot("pair", ["x", "y"], "side", "value")
        .groupBy("pair", "side", "value")
        .count()
    )
    ranks_df = with_sequence_position(
        partition_by_range(value_counts_df, "pair", "side", "value"),
        ["pair", "side"],
        ["value"],
        weight="count",
    )
    for side in ("x", "y"):
        mid_ranks_df = ranks_df.filter(col("side") == side).selectExpr(
            "pair", f"value as {side}", f"position + (count + 1) / 2 as {side}_rank"
        )
        points_df = join_hot_keys(points_df, mid_ranks_df, ["pair", side])
    correlations_df = points_df.groupBy("pair").agg(
        count("*").alias("n"),
        _safe_corr("x", "y").alias("pearson"),
        _safe_corr("x_rank", "y_rank").alias("spearman"),
    )
    values_sql = ", ".join(
        f"({pair_id}, '{x}', '{y}')" for pair_id, (x, y) in enumerate(pairs)
    )
    all_pairs_df = current_df.sparkSession.sql(
        f"values {values_sql} as pairs(pair, x, y)"
    )
    return (
        all_pairs_df.join(correlations_df, "pair", "left").drop("pair").fillna(0, ["n"])
    )
