"""Build reports for many results folders at once.

Column names are stored as data rather than schema, so no step loops over folders or files. ``tables_df`` holds the
rows of ``result_files.load_tables`` whose status is 'loaded'.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from repocensus.functions import advisory_ids, json_text
from repocensus.functions.expressions import bind
from repocensus.functions.numbers import to_count, to_number, vuln_ratio
from repocensus.operators.ordering import (
    validate_limit,
    with_sequence_position,
    latest,
    partition_by_range,
)
from repocensus.operators.skew import broadcast_if_small
from repocensus.operators.vulnerability_report import (
    COLUMN_ALIASES,
    PASSTHROUGH_COLUMNS,
    PASSTHROUGH_REPO_COLUMNS,
    VULNERABILITY_KEYWORD,
    vulnerability_sort_key,
)
from repocensus.sources import result_files
from repocensus.workspace import materialize

SUMMARY_TABLE = "summary"
SUMMARY_METRICS = ("size_kb", "lines_of_code", "avg_complexity", "dependencies")

_TABLE_KEYS = ("folder", "table_name")


def loaded(files_df: DataFrame) -> DataFrame:
    return files_df.filter("status = 'loaded'")


def filter_files_by_name(files_df: DataFrame, pattern: str) -> DataFrame:
    """Filter raw files by a case-insensitive name match, so that only matching files need to be parsed."""
    return files_df.filter(col("file_name").rlike(f"(?i){pattern}"))


def errors(files_df: DataFrame) -> DataFrame:
    """The unreadable files and, with a null ``file_name``, the folders that have no CSV or JSON file at all."""
    no_data_folders_df = (
        files_df.groupBy("folder")
        .agg(expr("every(status = 'ignored') as barren"))
        .filter("barren")
    )
    unreadable_df = files_df.filter("status = 'unreadable'").select(
        "folder", "file_name", "problem"
    )
    return unreadable_df.union(
        no_data_folders_df.selectExpr("folder", "null", "'no CSV or JSON file'")
    )


def to_flat_json_records(tables_df: DataFrame) -> DataFrame:
    """Serialize each record as a JSON object containing all of its table's columns."""

    def quote_json_string(text: Column) -> Column:
        return regexp_extract(to_json(array(text)), r"(?s)\[(.*)\]", 1)

    def format_json_field(name: Column, cell: Column) -> Column:
        value = when(~json_text.is_string(cell), cell).otherwise(
            quote_json_string(json_text.as_string(cell))
        )
        return concat_ws(":", quote_json_string(name), value)

    records_df = tables_df.select(
        "file_id", "columns", posexplode("records").alias("row_no", "cells")
    )
    json_fields = array_join(zip_with("columns", "cells", format_json_field), ",")
    return records_df.select(
        "file_id",
        col("row_no").cast("bigint"),
        format_string("{%s}", json_fields).alias("record"),
    )


def extract_typed_cells(tables_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the non-null cells of JSON tables with their JSON type (``kind``) and text or numeric value."""
    cell, kind = col("cell"), col("kind")
    number_value = when(kind == "number", cell.cast("double")).when(
        kind == "array", json_array_length(cell)
    )
    return (
        result_files.cells(tables_df, *passthrough_columns)
        .filter(cell.isNotNull())
        .withColumn("kind", json_text.json_type(cell))
        .withColumn(
            "text_value", when(kind.isin("string", "boolean"), json_text.as_text(cell))
        )
        .withColumn("number_value", number_value)
        .drop("column_no", "cell")
    )


def converted_cells(tables_df: DataFrame) -> DataFrame:
    """Convert each cell to a ``number_value`` if it is a number or numeric string, and otherwise to a ``text_value``.

    If a column name is duplicated, only the first occurrence is kept.
    """
    text = json_text.as_text(col("cell"))
    deduplicated_columns_sql = "transform(columns, (name, at) -> if(array_position(columns, name) = at + 1, name, null))"
    return (
        result_files.cells(
            tables_df.withColumn("columns", expr(deduplicated_columns_sql)),
            *_TABLE_KEYS,
        )
        .filter("column_name is not null")
        .withColumn("number_value", to_number(text))
        .withColumn("text_value", when(isnull("number_value"), text))
        .drop("cell")
    )


def profile_column_types(cells_df: DataFrame) -> DataFrame:
    """Classify each column in ``converted_cells`` as 'empty', 'numeric', 'text' or 'mixed', with numeric statistics."""
    kind_sql = """case when filled_cells = 0 then 'empty' when numeric_cells = filled_cells then 'numeric'
                   when numeric_cells = 0 then 'text' else 'mixed' end as kind"""
    return (
        cells_df.groupBy(*_TABLE_KEYS, "column_name")
        .agg(
            expr("count(number_value) + count(text_value) as filled_cells"),
            expr("count(number_value) as numeric_cells"),
            *(
                expr(f"{agg_func}(number_value) as {agg_func}_value")
                for agg_func in ("min", "max", "sum")
            ),
        )
        .selectExpr(
            *_TABLE_KEYS,
            "column_name",
            "filled_cells",
            "numeric_cells",
            kind_sql,
            "min_value",
            "max_value",
            "sum_value",
        )
    )


def _first_matching_column(pattern: str) -> Column:
    return get(F.filter("columns", lambda name: name.rlike(f"(?i){pattern}")), 0)


def with_column_roles(tables_df: DataFrame) -> DataFrame:
    """Filter to vulnerability tables and add the column name matching each role, or null if there is no match."""
    role_columns = {
        role: coalesce(*(_first_matching_column(rf"\A{alias}\z") for alias in aliases))
        for role, aliases in COLUMN_ALIASES.items()
    }
    passthrough_columns = array_intersect(lit(list(PASSTHROUGH_COLUMNS)), "columns")
    return tables_df.filter(
        col("table_name").rlike(f"(?i){VULNERABILITY_KEYWORD}")
    ).withColumns(
        {
            "list_column": _first_matching_column(VULNERABILITY_KEYWORD),
            **role_columns,
            "kept_columns": passthrough_columns,
        }
    )


def _get_last_table_with_role(roles_df: DataFrame, role: str) -> DataFrame:
    """Return each folder's last table by file name among those that have a column for ``role``."""
    candidates_df = roles_df.filter(isnotnull(role))
    last_file_ids_df = (
        candidates_df.groupBy("folder")
        .agg(max_by("file_id", "file_name").alias("file_id"))
        .select("file_id")
    )
    return candidates_df.join(
        broadcast_if_small(last_file_ids_df), "file_id", "left_semi"
    )


def _transform_records(
    transform_fn: Callable[..., Column], *column_names: Column
) -> Column:
    """Apply ``transform_fn(row_no, *cells)`` to each record of a table, passing the cells of the named columns."""
    column_indices = array(
        *(array_position("columns", name).cast("int") - 1 for name in column_names)
    )

    def transform_with_indices(indices: Column) -> Column:
        def transform_record(record: Column, row_no: Column) -> Column:
            cells = (get(record, indices[i]) for i in range(len(column_names)))
            return transform_fn(row_no.cast("bigint").alias("row_no"), *cells)

        return transform("records", transform_record)

    return bind(column_indices, transform_with_indices)


def _build_summary_rows() -> Column:
    """Build a table's summary rows, most vulnerable first. A file is a single array, so sorting needs no shuffle."""

    def parse_counts(
        row_no: Column, repo: Column, dependencies: Column, vulnerable_deps: Column
    ) -> Column:
        return struct(
            row_no,
            json_text.as_text(repo).alias("repo"),
            bind(json_text.as_text(dependencies), to_count).alias("dependencies"),
            bind(json_text.as_text(vulnerable_deps), to_count).alias("vulnerable_deps"),
        )

    def add_sort_key_and_ratio(row: Column) -> Column:
        sort_key = vulnerability_sort_key(
            row["vulnerable_deps"], row["repo"], row["dependencies"], row["row_no"]
        )
        ratio = vuln_ratio(row["vulnerable_deps"], row["dependencies"])
        return struct(sort_key, row.withField("vuln_ratio", ratio).alias("row"))

    return sort_array(
        transform(
            _transform_records(parse_counts, *map(col, COLUMN_ALIASES)),
            add_sort_key_and_ratio,
        )
    )["row"]


def _build_advisory_pairs() -> Column:
    """Build one struct per record and advisory. A record without advisories gets one struct with a null ``cve``."""

    def expand_advisories(
        row_no: Column, repo: Column, path: Column, cell: Column
    ) -> Column:
        ids = advisory_ids.parse_ids(json_text.elements(cell), json_text.as_text(cell))
        passthrough_fields = json_text.as_text(repo).alias("repo"), json_text.as_text(
            path
        ).alias("path_usado")
        # Zipping with a single-element array pads an empty array to one null.
        padded_ids = zip_with(ids, array(lit(0)), lambda cve, _: cve)
        return transform(
            padded_ids,
            lambda cve, index: struct(
                row_no, index.alias("position"), *passthrough_fields, cve.alias("cve")
            ),
        )

    repo_column = get(
        array_intersect("kept_columns", lit(list(PASSTHROUGH_REPO_COLUMNS))), 0
    )
    return flatten(
        _transform_records(
            expand_advisories, repo_column, lit("path_usado"), col("list_column")
        )
    )


def build_ranked_summaries(roles_df: DataFrame, top_n: int) -> DataFrame:
    """Build the ranked vulnerability summary for each folder."""
    summary_df = _get_last_table_with_role(roles_df, "repo_column").select(
        "folder", posexplode(_build_summary_rows())
    )
    return summary_df.selectExpr(
        "folder",
        "col.*",
        "pos + 1L as rank",
        f"pos < {validate_limit(top_n)} as in_top",
    )


def extract_advisory_pairs(roles_df: DataFrame) -> DataFrame:
    """Extract the (repository, advisory) pairs for each folder."""
    return _get_last_table_with_role(roles_df, "list_column").select(
        "folder", inline(_build_advisory_pairs())
    )


def summary_drift(tables_df: DataFrame) -> DataFrame:
    """Compute each repository's metric deltas between consecutive run summaries that include it.

    Runs are ordered by their summary's ``modified_at``. Duplicate repositories in a summary resolve to the last row.
    """

    def parse_metrics(row_no: Column, repo: Column, *cells: Column) -> Column:
        metrics = (
            to_number(json_text.as_text(cell)).alias(name)
            for name, cell in zip(SUMMARY_METRICS, cells)
        )
        return struct(row_no, json_text.as_text(repo).alias("repo"), *metrics)

    run_order = ("modified_at", "folder")
    records = inline(
        _transform_records(parse_metrics, *map(lit, ("repo", *SUMMARY_METRICS)))
    )
    metrics_df = (
        tables_df.filter(col("table_name") == SUMMARY_TABLE)
        .select(*run_order, records)
        .filter("repo is not null")
    )
    runs_df = partition_by_range(
        latest(metrics_df, ["repo", "folder"], ["row_no"]), "repo", *run_order
    )
    run_pairs_df = with_sequence_position(
        runs_df, ["repo"], run_order, following=struct("folder", *SUMMARY_METRICS)
    )
    deltas = (f"following.{name} - {name} as {name}_delta" for name in SUMMARY_METRICS)
    return run_pairs_df.filter("following is not null").selectExpr(
        "repo", "folder", "following.folder as next_folder", *deltas
    )


def _to_table_struct(
    table_name: str,
    rows_sql: str,
    text_columns: Sequence[str],
    numeric_columns: Sequence[str] = (),
) -> Column:
    """Convert an array of structs to the schema of a parsed file."""

    def encode_record(row: Column) -> Column:
        return array(
            *(json_text.tag_string(row[name]) for name in text_columns),
            *(row[name].cast("string") for name in numeric_columns),
        )

    return struct(
        lit(table_name).alias("table_name"),
        lit([*text_columns, *numeric_columns]).alias("columns"),
        transform(expr(rows_sql), encode_record).alias("records"),
    )


def build_bundle_tables(tables_df: DataFrame, top_n: int) -> DataFrame:
    """Return each folder's tables with their ``origin``. A derived table replaces a source table of the same name.

    Numeric strings in source tables are coerced to numbers.
    """
    roles_df = with_column_roles(tables_df)
    summary_columns = ["repo"], ["dependencies", "vulnerable_deps", "vuln_ratio"]
    summary_tables = array(
        _to_table_struct("vuln_by_repo", "rows", *summary_columns),
        _to_table_struct(
            "top_vulnerable",
            f"slice(rows, 1, {validate_limit(top_n)})",
            *summary_columns,
        ),
    )
    pair_tables = array(
        _to_table_struct("cves_exploded", "rows", ["repo", "path_usado", "cve"])
    )
    summaries_df, pairs_df = (
        _get_last_table_with_role(roles_df, role)
        .select("folder", rows.alias("rows"))
        .select("folder", inline(table_structs))
        for role, rows, table_structs in [
            ("repo_column", _build_summary_rows(), summary_tables),
            ("list_column", _build_advisory_pairs(), pair_tables),
        ]
    )
    derived_df = materialize(
        summaries_df.union(pairs_df).withColumn(
            "row_count", expr("bigint(size(records))")
        )
    )

    # Join only the rare source tables whose name conflicts with a derived table.
    has_name_conflict = col("table_name").isin(
        "cves_exploded", "vuln_by_repo", "top_vulnerable"
    )
    unmatched_df = tables_df.filter(has_name_conflict).join(
        derived_df, list(_TABLE_KEYS), "left_anti"
    )
    coerced_records = transform(
        "records", lambda record: transform(record, _coerce_numeric_cell)
    )
    sources_df = (
        tables_df.filter(~has_name_conflict)
        .unionByName(unmatched_df)
        .withColumn("records", coerced_records)
    )
    sources_df = sources_df.select(*derived_df.columns, lit("source").alias("origin"))
    return sources_df.union(derived_df.withColumn("origin", lit("derived")))


def _coerce_numeric_cell(cell: Column) -> Column:
    """Coerce a numeric string to a number cell, preserving its digits since a double would round a long id or count."""
    text = json_text.as_string(cell)
    return when(
        isnotnull(to_number(text)), btrim(text, lit(string.whitespace + "+"))
    ).otherwise(cell)
