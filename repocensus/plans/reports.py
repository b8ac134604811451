"""Jobs that transform result files and audit records into tables for a BI tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from repocensus.functions import advisory_ids, json_text, numbers
from repocensus.operators import audits, cleaning, results_folders, vulnerability_report
from repocensus.operators.vulnerability_report import (
    COLUMN_ALIASES,
    DEFAULT_TOP_N,
    VULNERABILITY_KEYWORD,
)
from repocensus.plans.catalog import project_repo_descriptor
from repocensus.sources import bundles, datasets, raw_files, result_files, sinks
from repocensus.sources.tables import read_table
from repocensus.workspace import materialize, resolve_output_folder, run_concurrently

__all__ = [
    "audit_report_bundle",
    "build_report",
    "clean_id_array",
    "coerce_numeric",
    "cves_exploded",
    "export_csv_roundtrip",
    "export_json_roundtrip",
    "flatten_records",
    "normalize_headers",
    "parse_id_list",
    "report_cves_exploded",
    "report_on_datasets",
    "report_on_folders",
    "report_vuln_by_repo",
    "resolve_columns",
    "scan_csv_tolerant",
    "scan_json_envelope",
    "scan_json_records",
    "scan_result_tables",
    "sink_csv",
    "sink_json",
    "sink_report_bundle",
    "sort_by_vulnerable",
    "stringify_for_export",
    "summary_drift",
    "to_count",
    "top_vulnerable",
    "vuln_by_repo",
    "vuln_ratio",
]


def _read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_files", spread=True)


def _read_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_records")


def _read_vulnerability_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    files = results_folders.filter_files_by_name(
        _read_result_files(spark, data_dir), VULNERABILITY_KEYWORD
    )
    return results_folders.with_column_roles(
        results_folders.loaded(result_files.load_tables(files))
    )


def _record_unreadable(parsed_files: DataFrame, out_dir: str | None) -> DataFrame:
    parsed_files = materialize(parsed_files)
    out_path = resolve_output_folder(parsed_files.sparkSession, out_dir)
    sinks.write_table(
        result_files.unreadable_files(parsed_files), f"{out_path}/unreadable_files"
    )
    return parsed_files


def scan_csv_tolerant(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract cells from all CSV result files regardless of their headers, skipping rows with too many fields.

    Writes ``unreadable_files``.
    """
    tables = _record_unreadable(
        result_files.parse_csv_files(_read_result_files(spark, data_dir)), out_dir
    )
    cells = result_files.cells(tables, "file_id").filter("row_no is not null")
    return cells.withColumn("value", json_text.as_string(col("cell"))).drop("cell")


def scan_json_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract cells from all JSON result files, supporting arrays, envelopes and single objects.

    Writes ``unreadable_files``.
    """
    tables = _record_unreadable(
        result_files.parse_json_files(_read_result_files(spark, data_dir)), out_dir
    )
    return results_folders.extract_typed_cells(tables, "file_id")


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cells and the envelope key from JSON result files that wrap their records in an object."""
    tables = result_files.parse_json_files(_read_result_files(spark, data_dir)).filter(
        "envelope_key is not null"
    )
    return results_folders.extract_typed_cells(tables, "file_id", "envelope_key")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record in the JSON result files into a JSON object with dot-separated keys."""
    return results_folders.to_flat_json_records(
        result_files.parse_json_files(_read_result_files(spark, data_dir))
    )


def scan_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each result file, including the reason for any that were not loaded as tables."""
    files = result_files.load_tables(_read_result_files(spark, data_dir))
    return files.select(
        "file_id", "folder", "file_name", "table_name", "status", "row_count"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed column names of every loaded result table, preserving case."""
    tables = results_folders.loaded(
        result_files.load_tables(_read_result_files(spark, data_dir))
    )
    return tables.select(
        "folder", "table_name", posexplode("columns").alias("column_no", "column_name")
    )


def coerce_numeric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the numeric cells of all loaded result tables and profile their column types.

    Writes ``converted_cells``.
    """
    tables = results_folders.loaded(
        result_files.load_tables(_read_result_files(spark, data_dir))
    )
    path = f"{resolve_output_folder(spark, out_dir)}/converted_cells"
    return results_folders.profile_column_types(
        sinks.write_table(results_folders.converted_cells(tables), path)
    )


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the vulnerability tables in the result files and map their columns to canonical fields."""
    column_mappings = _read_vulnerability_tables(spark, data_dir)
    return column_mappings.select(
        "folder", "table_name", "list_column", *COLUMN_ALIASES, "kept_columns"
    )


def report_vuln_by_repo(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build a ranked vulnerability summary for each results folder."""
    return results_folders.build_ranked_summaries(
        _read_vulnerability_tables(spark, data_dir), top_n
    )


def report_cves_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the (repository, advisory) pairs from each results folder."""
    return results_folders.extract_advisory_pairs(
        _read_vulnerability_tables(spark, data_dir)
    )


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift in each repository's reported metrics between runs, which can also reveal methodology changes."""
    files = results_folders.filter_files_by_name(
        _read_result_files(spark, data_dir), results_folders.SUMMARY_TABLE
    )
    return results_folders.summary_drift(
        results_folders.loaded(result_files.load_tables(files))
    )


def _write_report(
    files: DataFrame, out_dir: str, top_n: int, file_format: str
) -> DataFrame:
    parsed_files = result_files.load_tables(files)
    tables = results_folders.loaded(parsed_files)
    index, _ = run_concurrently(
        files.sparkSession,
        lambda: bundles.write_folder_bundles(
            results_folders.build_bundle_tables(tables, top_n), out_dir, file_format
        ),
        lambda: sinks.write_table(
            results_folders.errors(parsed_files), f"{out_dir}/errors"
        ),
    )
    return index


def build_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    file_format: str = "csv",
) -> DataFrame:
    """Build a bundle of cleaned and derived tables for each stored results folder.

    Writes ``tables`` (one CSV file per table), ``index`` (their file paths) and ``errors`` (unreadable files and
    folders without CSV or JSON). With ``file_format="parquet"``, all tables are written as a single dataset of cells.
    """
    return _write_report(
        _read_result_files(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        top_n,
        file_format,
    )


def report_on_folders(
    spark: SparkSession,
    folders: str,
    out_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    file_format: str = "csv",
) -> DataFrame:
    """Build the same report as ``build_report`` from raw CSV and JSON files, given a folder path or glob."""
    files = raw_files.read_results_folders(spark, folders)
    if files.filter(result_files.has_suffix()).isEmpty():
        raise FileNotFoundError(f"No CSV or JSON file in {folders}")
    return _write_report(
        files, resolve_output_folder(spark, out_dir), top_n, file_format
    )


def report_on_datasets(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    file_format: str = "parquet",
) -> DataFrame:
    """Build one bundle from a folder of large CSV and JSON datasets, such as the output of the other jobs."""
    tables = {
        name: cleaning.normalize_headers(cleaning.flatten_records(table))
        for name, table in datasets.read_datasets(spark, folder).items()
    }
    converted_tables = {
        name: cleaning.coerce_numeric(table) for name, table in tables.items()
    }
    derived_tables = vulnerability_report.derive_tables(tables, top_n)
    return bundles.write_bundle(
        converted_tables,
        derived_tables,
        resolve_output_folder(spark, out_dir),
        file_format,
    )


def clean_id_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the advisory IDs of audit records that store them as an array."""
    records = audits.deduplicate_records(
        _read_audit_records(spark, data_dir).select("record_id", "cves_array").dropna()
    )
    return records.select(
        "record_id", advisory_ids.clean_id_array(col("cves_array")).alias("ids")
    )


def parse_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each audit record's advisory IDs from an array, a serialized list or a comma-separated string."""
    records = audits.deduplicate_records(
        _read_audit_records(spark, data_dir).select("record_id", *audits.ID_COLUMNS)
    )
    return records.select("record_id", audits.listed_ids().alias("ids"))


def cves_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each audit record into one row per advisory ID."""
    records = read_table(spark, data_dir, "audit_records", spread=True)
    return vulnerability_report.explode_ids(
        records, audits.listed_ids(), ["record_id", "repo", "path_usado"]
    )


def to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the audit records' three count columns from strings to numbers, using 0 for missing or invalid values."""
    counts = (numbers.to_count(col(name)).alias(name) for name in audits.COUNT_COLUMNS)
    return _read_audit_records(spark, data_dir).select("record_id", *counts)


def vuln_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit record's numeric dependency counts and its ratio of vulnerable dependencies."""
    return vulnerability_report.summarize(
        _read_audit_records(spark, data_dir), ["record_id"]
    )


def vuln_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of vulnerable dependencies for each audit record."""
    return vuln_by_repo(spark, data_dir).select("record_id", "vuln_ratio")


def sort_by_vulnerable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all audit records by vulnerable dependency count in descending order."""
    return vulnerability_report.sort_summary(vuln_by_repo(spark, data_dir), "record_id")


def top_vulnerable(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` audit records, ranked by vulnerable dependency count."""
    return vulnerability_report.top_vulnerable(
        vuln_by_repo(spark, data_dir), top_n, "record_id"
    )


def audit_report_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    file_format: str = "parquet",
) -> DataFrame:
    """Export all audit records as one vulnerability table, with its three derived tables and an index."""
    records = cleaning.with_numeric_columns(
        _read_audit_records(spark, data_dir), audits.COUNT_COLUMNS
    )
    derived_tables = {
        "cves_exploded": cves_exploded(spark, data_dir),
        "vuln_by_repo": sort_by_vulnerable(spark, data_dir),
        "top_vulnerable": top_vulnerable(spark, data_dir, top_n),
    }
    return bundles.write_bundle(
        {"dependencies_cve": records},
        derived_tables,
        resolve_output_folder(spark, out_dir),
        file_format,
    )


def sink_report_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the catalog, scopes, advisories and registry as a bundle of lookup tables for a dashboard."""
    table_names = ("repo_catalog", "repo_scopes", "advisories", "package_versions")
    tables = {
        name: read_table(spark, data_dir, name).withColumnRenamed("full_name", "repo")
        for name in table_names
    }
    return bundles.write_bundle(
        tables, {}, resolve_output_folder(spark, out_dir), file_format
    )


def export_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the audit records to ``audit_records.csv`` and read them back."""
    return sinks.write_csv(
        _read_audit_records(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/audit_records.csv",
    )


def export_json_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the audit records to ``audit_records.json`` and read them back."""
    return sinks.write_json(
        _read_audit_records(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/audit_records.json",
    )


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the download list of all repositories to ``repositories.csv`` and read it back."""
    path = f"{resolve_output_folder(spark, out_dir)}/repositories.csv"
    return sinks.write_csv(project_repo_descriptor(spark, data_dir), path)


def sink_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the download list of all repositories to ``repositories.json`` and read it back."""
    path = f"{resolve_output_folder(spark, out_dir)}/repositories.json"
    return sinks.write_json(project_repo_descriptor(spark, data_dir), path)


def stringify_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all advisory feed columns to strings, for tools that do not support nested or typed values."""
    return sinks.stringify(read_table(spark, data_dir, "advisory_updates"))
