"""Derive the three report tables from a vulnerability table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, isnull, lit, struct
from pyspark.sql.types import ArrayType

from repocensus.functions import advisory_ids
from repocensus.functions.expressions import ColumnOrName, quoted_col
from repocensus.functions.numbers import to_count, vuln_ratio
from repocensus.operators.ordering import descending_sort_key, rank_top_n

DEFAULT_TOP_N = 50

# Case-insensitive substring that identifies a vulnerability table and its advisory list column by name.
VULNERABILITY_KEYWORD = "cve"
# Accepted column names for each role, case-insensitive and in priority order.
COLUMN_ALIASES = {
    "repo_column": ("repo", "repository", "full_name"),
    "dependencies_column": ("dependencies", "deps", "num_dependencies"),
    "vulnerable_column": ("vulnerable_deps", "vulnerable", "vuln", "vulnerabilities"),
}
# Columns passed through with each advisory id, matched case-sensitively.
PASSTHROUGH_REPO_COLUMNS = ("repo", "Repo", "repository")
PASSTHROUGH_COLUMNS = (*PASSTHROUGH_REPO_COLUMNS, "path_usado")


def explode_ids(
    df: DataFrame, ids: Column, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode ``ids`` to one row per id. A record without ids produces one row with a null ``cve``."""
    return df.select(*passthrough_columns, explode_outer(ids).alias("cve"))


def summarize(df: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Return each record's ``repo``, its two counts parsed as numbers, and their ratio, without aggregating."""
    counts = (
        to_count(col(name)).alias(name) for name in ("dependencies", "vulnerable_deps")
    )
    ratio = vuln_ratio(col("vulnerable_deps"), col("dependencies"))
    return df.select(*passthrough_columns, "repo", *counts).withColumn(
        "vuln_ratio", ratio
    )


def vulnerability_sort_key(
    vulnerable_deps: ColumnOrName, repo: ColumnOrName, *tiebreakers: ColumnOrName
) -> Column:
    """Build a sort key that orders by vulnerable count (not ratio) descending, then by repository with nulls last."""
    return struct(
        descending_sort_key(vulnerable_deps), isnull(repo), repo, *tiebreakers
    )


def summary_sort_key(*tiebreakers: str) -> Column:
    """Build the sort key for a vulnerability summary."""
    return vulnerability_sort_key(
        "vulnerable_deps", "repo", "dependencies", *tiebreakers
    )


def sort_summary(summary_df: DataFrame, *tiebreakers: str) -> DataFrame:
    return summary_df.orderBy(summary_sort_key(*tiebreakers))


def top_vulnerable(summary_df: DataFrame, top_n: int, *tiebreakers: str) -> DataFrame:
    return rank_top_n(summary_df, summary_sort_key(*tiebreakers), top_n)


def _resolve_role_column(df: DataFrame, role: str) -> Column | None:
    matches = (
        name
        for alias in COLUMN_ALIASES[role]
        for name in df.columns
        if name.lower() == alias
    )
    return next((quoted_col(name).cast("string") for name in matches), None)


def _extract_advisory_ids(df: DataFrame) -> Column | None:
    for field in df.schema:
        if VULNERABILITY_KEYWORD in field.name.lower():
            if isinstance(field.dataType, ArrayType):
                return advisory_ids.clean_id_array(
                    quoted_col(field.name).cast("array<string>")
                )
            return advisory_ids.parse_id_text(quoted_col(field.name).cast("string"))
    return None


def derive_tables(
    tables: Mapping[str, DataFrame], top_n: int = DEFAULT_TOP_N
) -> dict[str, DataFrame]:
    """Find the vulnerability tables and their columns by name, and derive the report tables those columns support.

    Tables are never combined: the last one with an advisory list produces ``cves_exploded``, and the last one with a
    repository column produces ``vuln_by_repo`` and ``top_vulnerable``.
    """
    derived_tables = {}
    for df in (
        df for name, df in tables.items() if VULNERABILITY_KEYWORD in name.lower()
    ):
        if (ids := _extract_advisory_ids(df)) is not None:
            derived_tables["cves_exploded"] = explode_ids(
                df, ids, [name for name in PASSTHROUGH_COLUMNS if name in df.columns]
            )
        repo, *counts = (_resolve_role_column(df, role) for role in COLUMN_ALIASES)
        if repo is not None:
            raw_counts_df = df.select(
                repo, *(lit("0") if count is None else count for count in counts)
            )
            summary_df = summarize(
                raw_counts_df.toDF("repo", "dependencies", "vulnerable_deps")
            )
            derived_tables["vuln_by_repo"] = sort_summary(summary_df)
            derived_tables["top_vulnerable"] = top_vulnerable(summary_df, top_n)
    return derived_tables
