"""Test helpers for building input tables and comparing results."""

import io
import math
import os
import re
import uuid
import warnings
import zipfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from repocensus import restatements

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_RANGE_TYPE = pa.struct({"package": _TEXT, "introduced": _TEXT, "fixed": _TEXT})
COLUMNS = {
    "repo_catalog": {
        "repo_id": _LONG,
        **dict.fromkeys(["full_name", "html_url", "language"], _TEXT),
        **dict.fromkeys(["stargazers_count", "forks_count", "size"], _LONG),
        **dict.fromkeys(["updated_at", "default_branch"], _TEXT),
        **dict.fromkeys(["created_at", "fetched_at"], _TIME),
    },
    "search_pages": {
        "response_id": _LONG,
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "repo_files": {"repo": _TEXT, "path": _TEXT, "size_bytes": _LONG, "content": _TEXT},
    "repo_archives": {
        "archive_id": _LONG,
        "repo": _TEXT,
        "branch": _TEXT,
        "fetched_at": _TIME,
        "content": pa.binary(),
    },
    "repo_scopes": {"repo": _TEXT, "path_usado": _TEXT},
    "result_files": {
        "file_id": _LONG,
        **dict.fromkeys(["folder", "file_name"], _TEXT),
        "modified_at": _TIME,
        "content": pa.binary(),
    },
    "audit_records": {
        "record_id": _LONG,
        "repo": _TEXT,
        **dict.fromkeys(["audited_at", "received_at"], _TIME),
        **dict.fromkeys(["stars", "forks"], _LONG),
        **dict.fromkeys(
            ["dependencies", "dev_dependencies", "vulnerable_deps", "cves"], _TEXT
        ),
        "cves_array": pa.list_(_TEXT),
        "path_usado": _TEXT,
        **dict.fromkeys(["size_kb", "lines_of_code"], _LONG),
        "avg_complexity": pa.float64(),
    },
    "advisories": {
        **dict.fromkeys(
            ["advisory_id", "package", "introduced", "fixed", "severity"], _TEXT
        ),
        "aliases": pa.list_(_TEXT),
        "published_at": _TIME,
    },
    "advisory_updates": {
        "update_id": _LONG,
        "advisory_id": _TEXT,
        **dict.fromkeys(["modified_at", "received_at"], _TIME),
        "withdrawn": pa.bool_(),
        "severity": _TEXT,
        "affected": pa.list_(_RANGE_TYPE),
    },
    "package_versions": {"package": _TEXT, "version": _TEXT, "published_at": _TIME},
    "package_edges": dict.fromkeys(
        ["package", "version", "dep_package", "dep_version"], _TEXT
    ),
    "native_replacements": {"package": _TEXT, "native_api": _TEXT},
}


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data, such as sf0.001.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_source_file(repo, path, content, size_bytes=None):
    size = len((content or "").encode()) if size_bytes is None else size_bytes
    return {"repo": repo, "path": path, "size_bytes": size, "content": content}


def build_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tables(data_dir, **tables):
    """Append rows (dicts or tuples) to each named table as a new Parquet file. Missing tables are created empty."""
    for name, columns in COLUMNS.items():
        path = Path(data_dir) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, name):
    """Run the named reference SQL query in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in COLUMNS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(restatements.build_sql(name)))


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples with UTC timestamps."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def _sort_key(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicate counts, ignoring order and floating-point rounding."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"found {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_concurrently(func, cases):
    """Run ``func(case)`` concurrently and return the completed futures, keyed by case.

    On small inputs, a single job leaves most cores idle.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def plans_run(spark):
    """Capture the physical plan of every query run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    plans = []
    last_id = next((execution.executionId() for execution in iter_executions()), -1)
    with settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    plans += (
        e.physicalPlanDescription()
        for e in takewhile(lambda e: e.executionId() > last_id, iter_executions())
    )


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the local session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def find_plan_nodes(plans, node_type):
    """Return the description, including input columns, of each ``node_type`` node in plans from ``plans_run``."""
    return [
        node
        for plan in plans
        for node in re.findall(
            rf"^\(\d+\) {node_type}\b.*(?:\n.+)+", plan, re.MULTILINE
        )
    ]


# Force large-data execution paths on small inputs: many partitions, and shuffle joins instead of broadcasts.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Also lower the AQE thresholds so that a key with roughly 10,000 rows counts as skewed.
SKEWED_DATA_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}
