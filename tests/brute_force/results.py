"""Reference implementations of the jobs that read results folders or build bundle indexes."""

import ast
import csv
import io
import json
import math
import re
from collections import defaultdict
from contextlib import suppress
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from repocensus.functions.csv_text import MISSING_VALUES
from repocensus.sources.bundles import DERIVED_DESCRIPTIONS, SOURCE_DESCRIPTION
from tests.brute_force.trees import parse_strict_json
from tests.helpers import read_rows, run_sql


@dataclass
class Table:
    columns: list
    records: list
    envelope_key: str | None = None

    def column(self, name):
        return [
            record[self.columns.index(name)] if name in self.columns else None
            for record in self.records
        ]

    def first_named(self, *aliases):
        return next(
            (
                name
                for alias in aliases
                for name in self.columns
                if name.lower() == alias
            ),
            None,
        )

    def roles(self):
        return (
            next((name for name in self.columns if "cve" in name.lower()), None),
            self.first_named("repo", "repository", "full_name"),
            self.first_named("dependencies", "deps", "num_dependencies"),
            self.first_named(
                "vulnerable_deps", "vulnerable", "vuln", "vulnerabilities"
            ),
            [
                name
                for name in ("repo", "Repo", "repository", "path_usado")
                if name in self.columns
            ],
        )


def read_csv(text):
    # Append a sentinel line to detect an unclosed quote, which would make it part of the quoted field.
    lines = io.StringIO(text.removeprefix("\ufeff") + "\nend", newline="\n").readlines()
    reader = csv.reader(lines)
    *records, last_record = [
        record for record in reader if lines[reader.line_num - 1].strip()
    ]
    if last_record != ["end"] or not records:
        return None
    header, *body = records
    padded = (
        record + [""] * (len(header) - len(record))
        for record in body
        if len(record) <= len(header)
    )
    cells = [
        [None if field in MISSING_VALUES else field for field in record]
        for record in padded
    ]
    return Table([name.strip() for name in header], cells)


def _flatten(record, prefix=""):
    cells = {}
    for key, value in record.items():
        cells |= (
            _flatten(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {(prefix + key).strip(): value}
        )
    return cells


def _read_json(text):
    if parse_strict_json(text) is None and text.strip() != "null":
        return None
    document = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    envelope_key = None
    records = document if isinstance(document, list) else []
    if isinstance(document, dict):
        envelope_key = next(
            (key for key, value in document.items() if isinstance(value, list)), None
        )
        records = [document] if envelope_key is None else document[envelope_key]
    if any(not isinstance(record, dict) for record in records):
        return None
    columns = list({name: None for record in records for name in _flatten(record)})
    return Table(
        columns,
        [[_flatten(record).get(name) for name in columns] for record in records],
        envelope_key,
    )


def _parse_files(data_dir, suffixes=(".csv", ".json")):
    """Yield (file row, parsed table) pairs. The table is None for skipped or unreadable files."""
    for row in sorted(
        read_rows(data_dir, "result_files"), key=lambda row: row["file_name"]
    ):
        name, table = row["file_name"].lower(), None
        if "/" not in name and name.endswith(suffixes) and row["content"] is not None:
            text = row["content"].decode(errors="ignore")
            if text.encode() == row["content"]:
                table = read_csv(text) if name.endswith(".csv") else _read_json(text)
        yield row, table


def _get_table_name(file_name):
    stem, _, suffix = file_name.rpartition(".")
    return (
        stem if stem and "/" not in stem and suffix.lower() in ("csv", "json") else None
    )


def _load_tables_by_folder(data_dir):
    """Return a mapping of folder -> table name -> (file id, table), ordered by file name."""
    folders = defaultdict(dict)
    for row, table in _parse_files(data_dir):
        if table and (name := _get_table_name(row["file_name"])):
            folders[row["folder"]].pop(name, None)
            folders[row["folder"]][name] = row["file_id"], table
    return folders


def _load_tables(data_dir):
    folders = _load_tables_by_folder(data_dir).items()
    return [
        (folder, name, table)
        for folder, tables in folders
        for name, (_, table) in tables.items()
    ]


def _to_text(cell):
    if isinstance(cell, list):
        return f"[{','.join(map(_to_json_text, cell))}]"
    return (
        None
        if cell is None
        else str(cell).lower() if isinstance(cell, bool) else str(cell)
    )


def _to_json_text(cell):
    return (
        json.dumps(cell, ensure_ascii=False)
        if cell is None or isinstance(cell, str)
        else _to_text(cell)
    )


def _to_number(cell):
    numeric_match = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", _to_text(cell) or "", re.ASCII
    )
    return Decimal(_to_text(cell)) if numeric_match else None


def count_of(cell):
    number = _to_number(cell)
    return int(number) if number is not None and -(2**63) - 1 < number < 2**63 else 0


def parse_ids(cell):
    if not isinstance(cell, list):
        text = (_to_text(cell) or "").strip()
        parsed = parse_strict_json(text)
        with suppress(ValueError, SyntaxError):
            parsed = ast.literal_eval(text) if parsed is None else parsed
        if isinstance(parsed, list):
            return [
                value.strip()
                for value in map(_to_text, parsed)
                if value and value.strip()
            ]
        cell = [] if text.lower() == "nan" else text.strip("[] ").split(",")
    return [
        value.strip().strip("'\"")
        for value in map(_to_text, cell)
        if value and value.strip()
    ]


def scan_csv_tolerant(data_dir):
    for row, table in _parse_files(data_dir, ".csv"):
        for row_no, record in enumerate(table.records if table else []):
            yield from (
                (row["file_id"], row_no, i, table.columns[i], cell)
                for i, cell in enumerate(record)
            )


def _iter_json_cells(table):
    json_types = {str: "string", Decimal: "number", bool: "boolean", list: "array"}
    for row_no, record in enumerate(table.records if table else []):
        for name, cell in zip(table.columns, record):
            if isinstance(cell, str | bool):
                yield row_no, name, json_types[type(cell)], _to_text(cell), None
            elif cell is not None:
                yield row_no, name, json_types[type(cell)], None, float(
                    len(cell) if isinstance(cell, list) else cell
                )


def scan_json_records(data_dir):
    return [
        (row["file_id"], *cell)
        for row, table in _parse_files(data_dir, ".json")
        for cell in _iter_json_cells(table)
    ]


def scan_json_envelope(data_dir):
    for row, table in _parse_files(data_dir, ".json"):
        if table and table.envelope_key is not None:
            yield from (
                (row["file_id"], table.envelope_key, *cell)
                for cell in _iter_json_cells(table)
            )


def flatten_records(data_dir):
    for row, table in _parse_files(data_dir, ".json"):
        for row_no, record in enumerate(table.records if table else []):
            members = (
                f"{_to_json_text(name)}:{_to_json_text(cell)}"
                for name, cell in zip(table.columns, record)
            )
            yield row["file_id"], row_no, f"{{{','.join(members)}}}"


def scan_result_tables(data_dir):
    folders = _load_tables_by_folder(data_dir)
    for row, table in _parse_files(data_dir):
        name = _get_table_name(row["file_name"])
        status = "unreadable"
        row_count = None
        if name and table:
            status = (
                "loaded"
                if folders[row["folder"]][name][0] == row["file_id"]
                else "replaced"
            )
            row_count = len(table.records)
        yield row["file_id"], row["folder"], row["file_name"], name, (
            status if name else "ignored"
        ), row_count


def normalize_headers(data_dir):
    return [
        (folder, name, *column)
        for folder, name, table in _load_tables(data_dir)
        for column in enumerate(table.columns)
    ]


def coerce_numeric(data_dir):
    for folder, name, table in _load_tables(data_dir):
        for column in set(table.columns):
            non_null = [cell for cell in table.column(column) if cell is not None]
            numbers = [
                float(n)
                for n in map(_to_number, non_null)
                if n is not None and math.isfinite(float(n))
            ]
            kind = (
                ("mixed" if len(numbers) < len(non_null) else "numeric")
                if numbers
                else "text" if non_null else "empty"
            )
            stats = (
                (min(numbers), max(numbers), sum(numbers)) if numbers else [None] * 3
            )
            yield folder, name, column, len(non_null), len(numbers), kind, *stats


def resolve_columns(data_dir):
    return [
        (folder, name, *table.roles())
        for folder, name, table in _load_tables(data_dir)
        if "cve" in name.lower()
    ]


def _get_last_table_with_role(data_dir, role):
    tables = (
        (folder, table)
        for folder, name, table in _load_tables(data_dir)
        if "cve" in name.lower()
    )
    return {folder: table for folder, table in tables if table.roles()[role]}


def report_vuln_by_repo(data_dir):
    for folder, table in _get_last_table_with_role(data_dir, 1).items():
        repos, dependencies, vulnerable = map(table.column, table.roles()[1:4])
        rows = zip(
            range(len(repos)),
            map(_to_text, repos),
            map(count_of, dependencies),
            map(count_of, vulnerable),
        )
        for rank, row in enumerate(
            sorted(
                rows, key=lambda row: (-row[3], row[1] is None, row[1], row[2], row[0])
            ),
            1,
        ):
            yield folder, *row, (
                row[3] / row[2] if row[2] > 0 else None
            ), rank, rank <= 50


def report_cves_exploded(data_dir):
    for folder, table in _get_last_table_with_role(data_dir, 0).items():
        repo_column = next(
            (name for name in table.roles()[4] if name != "path_usado"), None
        )
        records = zip(*map(table.column, (repo_column, "path_usado", table.roles()[0])))
        for row_no, (repo, path, raw_cves) in enumerate(records):
            for position, cve in enumerate(parse_ids(raw_cves) or [None]):
                yield folder, row_no, position, _to_text(repo), _to_text(path), cve


def summary_drift(data_dir):
    modified_times = {
        row["file_id"]: row["modified_at"]
        for row in read_rows(data_dir, "result_files")
    }
    runs_by_repo = defaultdict(dict)
    for folder, tables in _load_tables_by_folder(data_dir).items():
        file_id, table = tables.get("summary", (None, Table([], [])))
        columns = map(
            table.column,
            ("repo", "size_kb", "lines_of_code", "avg_complexity", "dependencies"),
        )
        for repo, *cells in zip(*columns):
            runs_by_repo[_to_text(repo)][modified_times[file_id], folder] = list(
                map(_to_number, cells)
            )
    runs_by_repo.pop(None, None)
    for repo, metrics_by_run in runs_by_repo.items():
        for run, next_run in pairwise(sorted(metrics_by_run)):
            pairs = zip(metrics_by_run[run], metrics_by_run[next_run])
            yield repo, run[1], next_run[1], *(
                None if None in pair else float(pair[1] - pair[0]) for pair in pairs
            )


def build_report(data_dir):
    index = {
        (folder, name): ("source", len(table.records), SOURCE_DESCRIPTION)
        for folder, name, table in _load_tables(data_dir)
    }
    cve_folders = [row[0] for row in report_cves_exploded(data_dir)]
    counts = {
        (folder, "cves_exploded"): cve_folders.count(folder)
        for folder in _get_last_table_with_role(data_dir, 0)
    }
    for folder, table in _get_last_table_with_role(data_dir, 1).items():
        counts[folder, "vuln_by_repo"] = len(table.records)
        counts[folder, "top_vulnerable"] = min(len(table.records), 50)
    index |= {
        key: ("derived", count, DERIVED_DESCRIPTIONS[key[1]])
        for key, count in counts.items()
    }
    return [(*key, *entry) for key, entry in index.items()]


def _build_index_row(name, rows, repo_column="repo"):
    origin = "derived" if name in DERIVED_DESCRIPTIONS else "source"
    repos = {row.get(repo_column) for row in rows} - {None}
    return (
        name,
        origin,
        len(rows),
        len(repos),
        DERIVED_DESCRIPTIONS.get(name, SOURCE_DESCRIPTION),
    )


def audit_report_bundle(data_dir):
    yield _build_index_row("dependencies_cve", read_rows(data_dir, "audit_records"))
    yield from (
        _build_index_row(name, run_sql(data_dir, name).to_pylist())
        for name in DERIVED_DESCRIPTIONS
    )


def sink_report_bundle(data_dir):
    yield _build_index_row(
        "repo_catalog", read_rows(data_dir, "repo_catalog"), "full_name"
    )
    for name in ("repo_scopes", "advisories", "package_versions"):
        yield _build_index_row(name, read_rows(data_dir, name))
