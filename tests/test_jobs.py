"""Tests for job outputs, reruns and recovery from interruptions. All repositories and advisories are synthetic."""

import csv
import json
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import count_distinct

from repocensus import cli
from repocensus.jobs import discover_jobs
from repocensus.plans import (
    audits,
    catalog,
    code,
    dependencies,
    downloads,
    ingest,
    reports,
    security,
    study,
)
from repocensus.sources import bundles
from repocensus.streaming import collection
from tests.brute_force import trees
from tests.helpers import (
    assert_same_rows,
    run_sql,
    make_source_file,
    to_tuples,
    utc,
    write_tables,
    build_zip,
)


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def read_csv_output(output_dir):
    """Return the header and records from a directory of CSV part files."""
    header, records = None, []
    for part_file in sorted(output_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        records += rows
    return header, records


def list_paths(directory):
    return sorted(directory.rglob("*"))


def make_catalog_row(name, stars):
    return {
        "full_name": name,
        "language": "JavaScript",
        "stargazers_count": stars,
        "forks_count": 2,
        "size": 3,
    }


def manifest(repo, path="package.json", **sections):
    return make_source_file(repo, path, json.dumps(sections))


def test_repo_metrics_match_hand_computed_values(spark, tmp_path):
    js_source = """// Lines 3, 4, 6 and 8 hold code.

        function half(x) {
          if (x && x.ok) return 1./2 /* if (never)
          || ever */
          return `${x ? 'a' : 'b'} while`
        }
        const pick = list => list.find(item => /a||b/.test(item) || item)
        """
    ts_source = "interface I { m?(): () => void }\nclass C { get(a?: number): number { return a ?? 0 } }"
    files = [
        make_source_file("r", "a.js", js_source),
        make_source_file("r", "b.ts", ts_source),
        make_source_file("r", "c.md", "if (a) {}"),
    ]
    files += [manifest("r", dependencies={"a": "1", "b": "1"})]
    files += [manifest("r", "x/package.json", dependencies={"a": "1"})]
    data_dir = write_tables(
        tmp_path, repo_catalog=[make_catalog_row("r", 9)], repo_files=files
    )
    assert to_tuples(code.repo_metrics(spark, data_dir)) == [
        ("r", 9, 2, 3, 4, (4 + 1 + 2 + 1) / 4, 3)
    ]


def test_summary_is_written_as_csv_and_json_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "not" / "there"
    code.collect_summary(spark, awkward_dir, output_dir, limit=3)
    summary = code.collect_summary(
        spark, awkward_dir, output_dir, language="JavaScript", limit=2
    )

    expected = trees.collect_summary(awkward_dir)[:2]
    assert read_csv_output(output_dir / "summary.csv") == (
        summary.columns,
        [list(map(str, row)) for row in expected],
    )
    [part_file] = (output_dir / "summary.json").glob("part-*")
    assert [
        tuple(json.loads(line).values()) for line in part_file.read_text().splitlines()
    ] == expected
    problems = set(
        to_tuples(
            read_parquet(spark, output_dir / "unanalysed_files").select(
                "repo", "problem"
            )
        )
    )
    assert problems == {
        ("big/mono", "not UTF-8 text"),
        ("big/mono", "not one strict JSON object"),
    }


def test_downloads_pipeline_runs_from_raw_files_to_report(spark, tmp_path):
    item = {
        "html_url": "u",
        "stargazers_count": 9,
        "forks_count": 2,
        "size": 3,
        "language": "JavaScript",
    }
    files = {
        "responses/1.json": json.dumps(
            {"items": [item | {"full_name": f"o/{name}"} for name in "ab"]}
        ).encode(),
        "zips/o/a/main.zip": build_zip(
            ("a/_x.js", "f = x => x || 1"), ("a/package.json", '{"dependencies": [1]}')
        ),
        "zips/o/b/release/2.zip": b"no archive",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    data_dir = str(tmp_path / "data")
    results_dir = tmp_path / "results"
    ingest.ingest_responses(spark, data_dir, tmp_path / "responses")
    assert [
        ingest.ingest_archives(spark, data_dir, tmp_path / "zips").count()
        for _ in range(2)
    ] == [2, 2]

    summary = downloads.collect_summary_from_downloads(spark, data_dir, results_dir)
    assert_same_rows(
        summary.drop("archive_id"),
        [("o/a", 9, 2, 3, 1, 2.0, 1), ("o/b", 9, 2, 3, None, None, None)],
    )
    assert to_tuples(
        read_parquet(spark, results_dir / "checked_archives")
        .filter("problem is not null")
        .select("repo")
    ) == [("o/b",)]

    index = reports.report_on_datasets(spark, results_dir, tmp_path / "report")
    assert to_tuples(index.drop("description")) == [("summary", "source", 2, 2)]
    assert_same_rows(read_parquet(spark, tmp_path / "report/tables/summary"), summary)


def test_rejected_responses_and_items_are_quarantined(spark, awkward_dir, tmp_path):
    catalog.scan_repo_catalog(spark, awkward_dir, tmp_path)
    problems = {
        row[:2]: row[2]
        for row in to_tuples(read_parquet(spark, tmp_path / "quarantine"))
    }
    assert problems[0, 1] == "size is missing or of the wrong type"
    assert problems[6, None] == "body is not a JSON object with an array of items"
    assert problems[90, None] == problems[91, None] == "status is not 200"
    assert (11, None) not in problems


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (catalog.catalog_upsert, trees.catalog_upsert),
        (downloads.summary_incremental_refresh, trees.summary_incremental_refresh),
        (
            security.advisory_feed_merge,
            lambda data_dir: run_sql(data_dir, "advisory_feed_merge"),
        ),
    ],
    ids=["catalog", "summary", "advisories"],
)
def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before_commit, job, expected
):
    with stop_before_commit("-change"):
        job(spark, awkward_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, tmp_path), expected(awkward_dir))


def test_incremental_refresh_tracks_catalog_and_ignores_streaming_table(
    spark, tmp_path
):
    files = [make_source_file(repo, "a.js", "a\nb") for repo in ("old", "new", "gone")]
    one_line_zip = build_zip(("r/a.js", "a"))
    archives = [
        (n, repo, "main", utc("2024-01-01"), one_line_zip)
        for n, repo in enumerate(["old", "stray"])
    ]
    initial_dir, updated_dir = (
        write_tables(
            tmp_path / name,
            repo_files=files,
            repo_archives=archives,
            repo_catalog=catalog_rows,
        )
        for name, catalog_rows in [
            ("first", [make_catalog_row("old", 1), make_catalog_row("gone", 1)]),
            ("second", [make_catalog_row("old", 50), make_catalog_row("new", 7)]),
        ]
    )
    assert (
        collection.stream_repo_metrics(spark, initial_dir, tmp_path / "out").count()
        == 2
    )
    summary = downloads.summary_incremental_refresh(
        spark, initial_dir, tmp_path / "out"
    )
    assert_same_rows(
        summary, [("old", 1, 2, 3, 1, 0.0, 0, 0), ("gone", 1, 2, 3, 2, 0.0, 0, None)]
    )
    summary = downloads.summary_incremental_refresh(
        spark, updated_dir, tmp_path / "out"
    )
    assert_same_rows(
        summary, [("old", 50, 2, 3, 1, 0.0, 0, 0), ("new", 7, 2, 3, 2, 0.0, 0, None)]
    )
    paths_before = list_paths(tmp_path / "out")
    downloads.summary_incremental_refresh(spark, updated_dir, tmp_path / "out")
    assert list_paths(tmp_path / "out") == paths_before


def test_history_merge_recovers_from_interruption_between_table_commits(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    with stop_before_commit("/history/_commits/1/"):
        audits.audit_history_merge(spark, awkward_dir, tmp_path)
    for _ in range(2):
        history = audits.audit_history_merge(spark, awkward_dir, tmp_path)
        assert_same_rows(history, run_sql(awkward_dir, "audit_history_merge"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (audits.latest_audits, "audit_records"),
        (security.advisory_feed_merge, "advisory_updates"),
    ],
)
def test_result_is_independent_of_batch_order(
    spark, awkward_dir, awkward_tables, tmp_path, job, table
):
    for offset in (2, 0, 1):
        batch_tables = {table: awkward_tables[table][offset::3]}
        batch_dir = write_tables(
            tmp_path / str(offset),
            advisories=awkward_tables["advisories"],
            **batch_tables,
        )
        result = job(spark, batch_dir, tmp_path / "out")
    assert_same_rows(result, run_sql(awkward_dir, job.__name__))


def test_source_tree_merge_skips_processed_and_stale_archives(
    spark, awkward_dir, awkward_tables, tmp_path
):
    output_dir = tmp_path / "out"
    remaining_files = downloads.source_tree_merge(
        spark, awkward_dir, output_dir
    ).filter("action != 'deleted'")
    stored_files = (
        downloads.get_trees_table(spark, output_dir).read().filter("path is not null")
    )
    assert_same_rows(
        remaining_files.drop("action"),
        stored_files.selectExpr("repo", "path", "size_bytes", "sha2(content, 256)"),
    )

    paths_before = list_paths(output_dir)
    stale_archive = (
        99,
        "a/one",
        "main",
        utc("2024-01-01"),
        build_zip(("r/old.js", "a")),
    )
    replay_dir = write_tables(
        tmp_path / "again",
        repo_archives=[*awkward_tables["repo_archives"], stale_archive],
    )
    assert {
        row.action
        for row in downloads.source_tree_merge(spark, replay_dir, output_dir).collect()
    } == {"kept"}
    assert list_paths(output_dir) == paths_before


def test_measure_archives_resumes_from_last_commit(spark, awkward_dir, tmp_path):
    expected = list(trees.measure_archives_resumable(awkward_dir))
    assert (
        0
        < downloads.measure_archives(
            spark, awkward_dir, tmp_path, steps=3, stop_after=1
        ).count()
        < len(expected)
    )
    assert_same_rows(
        downloads.measure_archives(spark, awkward_dir, tmp_path, steps=2), expected
    )

    written_metrics = read_parquet(spark, tmp_path / "archive_metrics" / "0*")
    assert written_metrics.count() == len(expected)
    assert written_metrics.filter(
        "(status = 'unreadable') != (problem is not null)"
    ).isEmpty()
    paths_before = list_paths(tmp_path)
    assert_same_rows(downloads.measure_archives(spark, awkward_dir, tmp_path), expected)
    assert list_paths(tmp_path) == paths_before


def test_initial_and_resumed_runs_commit_in_multiple_steps(
    spark, awkward_dir, tmp_path
):
    downloads.measure_archives_resumable(spark, awkward_dir, tmp_path, steps=4)
    assert len(list(tmp_path.glob("archive_metrics/_commits/*"))) == 4


def test_parquet_report_tables_round_trip(spark, awkward_dir, tmp_path):
    index = reports.build_report(spark, awkward_dir, tmp_path, file_format="parquet")
    row_counts = (
        read_parquet(spark, tmp_path / "tables")
        .groupBy("folder", "table_name")
        .agg(count_distinct("row_no"))
    )
    assert {row for row in to_tuples(row_counts) if row[2]} == {
        (*row[:2], row[3]) for row in to_tuples(index) if row[3]
    }

    summary = bundles.read_bundled_table(spark, tmp_path, "plain", "summary")
    assert summary.columns == ["a", "b", "a", ""]
    assert tuple(summary.first()) == ("1", 'x,"y"\nz', "3", "4")
    top_vulnerable = bundles.read_bundled_table(
        spark, tmp_path, "plain", "top_vulnerable"
    )
    assert top_vulnerable.first().asDict() == {
        "repo": "r0",
        "dependencies": 0.0,
        "vulnerable_deps": 2.0,
        "vuln_ratio": None,
    }
    header_only = bundles.read_bundled_table(spark, tmp_path, "headers", "cve")
    assert header_only.columns == ["repo", "Repo", "cves", "path_usado"]
    assert (
        bundles.read_bundled_table(spark, tmp_path, "headers", "no_columns").count()
        == 2
    )


def test_report_tables_are_exported_as_standard_csv_by_default(
    spark, awkward_dir, sample_dir, tmp_path
):
    reports.build_report(spark, sample_dir, tmp_path)
    reports.build_report(spark, awkward_dir, tmp_path, top_n=3)

    exported = {}
    for entry in read_parquet(spark, tmp_path / "index").collect():
        header, records = exported[entry.folder, entry.table_name] = read_csv_output(
            tmp_path / entry.location
        )
        assert len(records) == entry.row_count and all(
            len(record) == len(header) for record in records
        )
    assert len(list(tmp_path.glob("tables/*/*"))) == len(exported)
    assert exported["plain", "summary"][1] == [
        ["1", 'x,"y"\nz', "3", "4"],
        ["5", "", "", ""],
        ["", "", " NA", '5" disk'],
        ["ab", "7e0", "", ""],
    ]
    assert (
        exported["plain", "top_vulnerable"][1]
        == exported["plain", "vuln_by_repo"][1][:3]
    )
    errors = set(to_tuples(read_parquet(spark, tmp_path / "errors")))
    assert {
        ("barren", None, "no CSV or JSON file"),
        ("broken", "open.csv", "a quote is never closed"),
    } <= errors


def test_report_on_folders_requires_csv_or_json_files(spark, tmp_path):
    results_dir = tmp_path / "results"
    with pytest.raises(FileNotFoundError, match="Nothing found"):
        reports.report_on_folders(spark, str(results_dir))
    (results_dir / "old").mkdir(parents=True)
    (results_dir / "old" / "ignored.csv").write_text("a\n1\n")
    (results_dir / "notes.txt").write_text("x")
    with pytest.raises(FileNotFoundError, match="No CSV or JSON"):
        reports.report_on_folders(spark, str(results_dir))

    record = {
        "repo": "o/r",
        "dependencies": 5,
        "vulnerable_deps": 3,
        "cves": ["A", "B", "C"],
    }
    (results_dir / "dependencies_cve.json").write_text(json.dumps([record], indent=2))
    row_counts = dict(
        to_tuples(
            reports.report_on_folders(spark, str(results_dir)).select(
                "table_name", "row_count"
            )
        )
    )
    assert row_counts == {
        "dependencies_cve": 1,
        "cves_exploded": 3,
        "vuln_by_repo": 1,
        "top_vulnerable": 1,
    }


def test_audit_bundle_preserves_summary_sort_order(spark, awkward_dir, tmp_path):
    reports.audit_report_bundle(spark, awkward_dir, tmp_path, file_format="csv")
    _, records = read_csv_output(tmp_path / "tables/vuln_by_repo")
    summary = to_tuples(run_sql(awkward_dir, "vuln_by_repo"))
    expected = sorted(
        summary, key=lambda row: (-row[3], row[1] is None, row[1], row[2], row[0])
    )
    assert [int(record[0]) for record in records] == [row[0] for row in expected]
    assert (
        "dev_dependencies_num"
        in read_csv_output(tmp_path / "tables/dependencies_cve")[0]
    )


def test_cleaning_quarantines_invalid_records_and_reports_value_quality(
    spark, tmp_path
):
    timestamps = {"audited_at": utc("2024-01-01"), "received_at": utc("2024-01-01")}
    raw_values = [("r", "5"), ("r", "-1"), ("r", None), (None, "3d")]
    records = [
        {"record_id": n, "repo": repo, "dependencies": count, **timestamps}
        for n, (repo, count) in enumerate(raw_values)
    ]
    audits.audit_records_clean(
        spark, write_tables(tmp_path, audit_records=records * 2), tmp_path
    )
    assert read_parquet(spark, tmp_path / "clean_records").count() == 3
    assert to_tuples(
        read_parquet(spark, tmp_path / "quarantine").select("record_id", "dependencies")
    ) == [(3, "3d")]
    assert {("dependencies", 1, 2), ("stars", 4, 0)} <= set(
        to_tuples(read_parquet(spark, tmp_path / "value_quality"))
    )


def test_invalid_manifests_and_unresolved_dependencies_are_reported(
    spark, awkward_dir, tmp_path
):
    dependencies.manifest_dependencies(spark, awkward_dir, tmp_path)
    security.match_advisories(spark, awkward_dir, tmp_path)
    manifests = to_tuples(run_sql(awkward_dir, "manifest_dependency_count"))
    unresolved = [
        row[:5]
        for row in to_tuples(run_sql(awkward_dir, "resolve_version_ranges"))
        if row[5] is None
    ]
    assert_same_rows(
        read_parquet(spark, tmp_path / "invalid_manifests"),
        [row[:2] for row in manifests if not row[2]],
    )
    assert_same_rows(
        read_parquet(spark, tmp_path / "unresolved_dependencies"), unresolved
    )


def test_security_report_matches_individual_job_results(spark, awkward_dir, tmp_path):
    index = {
        entry.table_name: entry
        for entry in security.security_report(spark, awkward_dir, tmp_path).collect()
    }
    assert {
        name: entry.description for name, entry in index.items()
    } == security.REPORT_DESCRIPTIONS
    unresolved_count = run_sql(awkward_dir, "resolve_version_ranges")[
        "version"
    ].null_count
    assert index.pop("unresolved_dependencies").row_count == unresolved_count
    for name, entry in index.items():
        expected = run_sql(awkward_dir, name)
        assert entry.row_count == len(expected)
        assert_same_rows(read_parquet(spark, tmp_path / "tables" / name), expected)


def test_study_resumes_if_interrupted_and_recomputes_if_completed(
    spark, sample_dir, tmp_path, stop_before_commit
):
    with stop_before_commit("_REPORTED"):
        study.study_report(spark, sample_dir, tmp_path)
    with mock.patch.object(
        study, "study_dataset", side_effect=RuntimeError("collected again")
    ):
        assert_same_rows(
            study.study_report(spark, sample_dir, tmp_path),
            trees.study_report(sample_dir),
        )
        with pytest.raises(RuntimeError, match="collected again"):
            study.study_report(spark, sample_dir, tmp_path)


def test_native_adoption_counts_library_and_native_calls(spark, tmp_path):
    mixed_source = """import pad from 'pad'; pad(a); pad.left(b); // pad(f)
               c.padStart(2); String(d).padStart(3); 'e.padStart(1)'"""
    files = [
        *[make_source_file("mixed", "a.js", mixed_source)] * 2,
        make_source_file(
            "mixed",
            "b.ts",
            "pad(1); window.fetch(u); fetch(u); api.fetch(u); new Promise(f); Promise.all(p)",
        ),
        make_source_file(
            "mixed",
            "package.json",
            '{"dependencies": {"pad": "1"}, "devDependencies": {"vow": "1"}}',
        ),
        make_source_file(
            "behind",
            "a.js",
            "const fetch = require('get/lib'); fetch(u); require('pad')",
        ),
        make_source_file(
            "behind", "package.json", '{"dependencies": {"vow": "1", "other": "1"}}'
        ),
    ]
    replacements = [
        ("pad", "String.prototype.padStart"),
        ("get", "fetch"),
        ("vow", "Promise"),
    ]
    data_dir = write_tables(
        tmp_path, repo_files=files, native_replacements=replacements
    )
    adoption = dependencies.native_api_adoption(spark, data_dir)
    expected = [
        ("mixed", "pad", True, 1, 2, 2, 0.5, "migrating"),
        ("mixed", "get", False, 0, 0, 2, 1.0, "native"),
        ("mixed", "vow", True, 0, 0, 2, 1.0, "native"),
        ("behind", "get", False, 1, 1, 0, 0.0, "library"),
        ("behind", "pad", False, 1, 0, 0, None, "imported only"),
        ("behind", "vow", True, 0, 0, 0, None, "declared only"),
    ]
    assert_same_rows(adoption.drop("native_api"), expected)


def test_native_adoption_scans_all_sources_and_ignores_shadowed_globals(
    spark, tmp_path
):
    shadowing_source = "function fetch(u) {} fetch(1); fetch(2); const { Promise } = x; new Promise(f); let s; s.padStart(1)"
    files = [
        make_source_file(
            "at once",
            "a.cjs",
            "require('pad')(s, 2); const t = require('pad').padStart(s); t.trim()",
        ),
        make_source_file("module", "a.mjs", "import pad from 'pad'; pad(1); pad(2)"),
        make_source_file(
            "bundle",
            "a.js",
            "const pad = require('pad');" + " x = 1;" * 150_000 + "pad(1)",
        ),
        make_source_file("own", "a.js", shadowing_source),
        make_source_file(
            "own", "b.js", "import fetch from './net'; fetch(1); window.fetch(2)"
        ),
    ]
    replacements = [
        ("pad", "String.prototype.padStart"),
        ("get", "fetch"),
        ("vow", "Promise"),
    ]
    data_dir = write_tables(
        tmp_path, repo_files=files, native_replacements=replacements
    )
    adoption = dependencies.native_api_adoption(spark, data_dir).select(
        "repo", "package", "library_calls", "native_calls"
    )
    expected = [
        ("at once", "pad", 2, 0),
        ("module", "pad", 2, 0),
        ("bundle", "pad", 1, 0),
    ]
    assert_same_rows(adoption, [*expected, ("own", "pad", 0, 1), ("own", "get", 0, 1)])


def test_only_unused_vulnerable_runtime_dependencies_are_removable(spark, tmp_path):
    runtime_deps = dict.fromkeys(["idle", "in-mjs", "in-cjs", "in-bundle"], "1.0.0") | {
        "old-in-dev": "2.0.0"
    }
    files = [
        manifest("r", dependencies=runtime_deps),
        manifest("r", "tools/package.json", devDependencies={"old-in-dev": "1.0.0"}),
        make_source_file("r", "a.mjs", "import 'in-mjs'"),
        make_source_file("r", "b.cjs", "require('in-cjs') // require('idle')"),
        make_source_file("r", "c.js", "x = 1; " * 150_000 + "require('in-bundle')"),
    ]
    data_dir = write_tables(
        tmp_path,
        repo_files=files,
        advisories=[(f"A-{name}", name, "0", "2.0.0") for name in runtime_deps],
    )
    assert to_tuples(security.removable_dependencies(spark, data_dir)) == [
        ("r", "idle", 1, 1, 0)
    ]


def test_alias_inherits_advisory_severity(spark, tmp_path):
    advisories = [
        {"advisory_id": "A", "package": "p", "severity": "HIGH", "aliases": ["B"]}
    ]
    record = {
        "record_id": 1,
        "repo": "r",
        "audited_at": utc("2024-01-01"),
        "cves": "B, C",
    }
    curve = audits.remediation_curve(
        spark, write_tables(tmp_path, advisories=advisories, audit_records=[record])
    )
    assert_same_rows(curve.select("severity", "at_risk"), [("high", 1), ("unknown", 1)])


def test_advisory_feed_is_exported_as_strings(spark, tmp_path):
    affected = [{"package": "p", "introduced": "0", "fixed": None}]
    update = (7, "A", utc("2024-01-01"), utc("2024-01-02T03:04"), False, None, affected)
    exported = reports.stringify_for_export(
        spark, write_tables(tmp_path, advisory_updates=[update])
    )
    timestamps = "2024-01-01T00:00:00.000000Z", "2024-01-02T03:04:00.000000Z"
    assert to_tuples(exported) == [
        (
            "7",
            "A",
            *timestamps,
            "false",
            None,
            '[{"package":"p","introduced":"0","fixed":null}]',
        )
    ]


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "top_vulnerable",
            awkward_dir,
            "--top-n",
            "2",
            "--save",
            str(tmp_path),
            "--save-as",
            "csv",
        ]
    )
    assert [
        record[0] for record in read_csv_output(tmp_path / "top_vulnerable.csv")[1]
    ] == ["1", "2"]


def test_cli_reports_missing_folder(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["report_on_folders", str(tmp_path / "missing")])
    assert exc_info.value.code == 1 and "Nothing found" in capsys.readouterr().err


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_cli_help_handles_percent_sign_in_job_docstring():
    def job(spark, data_dir):
        """Keep 80% of the rows."""

    assert "80% of" in cli.build_parser({"job": job}).format_help()


def test_docs_list_all_jobs():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(
        discover_jobs()
    )
