"""Small input tables that cover edge cases and malformed records.

All names, advisory ids and corrupt files here are synthetic test data.
"""

import json
import random
import zipfile
from datetime import timedelta

from tests.helpers import make_source_file, utc, build_zip

REPOS = [
    "big/mono",
    "a/one",
    "A/one",
    "b/two",
    "ç/três",
    "c/bare",
    "d/py",
    "e/tie",
    "f/last",
]
PACKAGES = ["pad", "Pad", "@s/clone", "get", "hub", "zero", "leaf"]
VERSIONS = [
    "0.0.1",
    "0.0.2",
    "0.1.0",
    "0.1.5",
    "1.0.0",
    "1.2.0",
    "1.9.0",
    "1.10.0",
    "2.0.0-rc.1",
    "2.0.0",
    "01.2.0",
]
SPECS = [
    *(
        "1.2.0",
        "7.7.7",
        "^1.2.0",
        "^0.1.0",
        "^0.0.1",
        "^0.0.0",
        "~1.9.0",
        "~0.1.6",
        "^9.0.0",
        "*",
        "latest",
        "",
    ),
    *(
        ">=1.0.0",
        "1.x",
        " 1.0.0",
        "1.0.0\n",
        "^1.0.0\n",
        "01.2.0",
        "2.0.0-rc.1",
        "1000000000.0.0",
        1,
        None,
        {"v": "1"},
    ),
]
IDS = [
    "CVE-2024-0001",
    "cve-2024-0001",
    "CVE-2023-123456",
    "GHSA-aaaa-bbbb-cccc",
    "GHSA-aaaa",
    "CVE-24-1",
    "é",
]
COUNTS = [
    "0",
    "3",
    "3",
    "12",
    " 7 ",
    "+7",
    "7.9",
    "7e0",
    "-1",
    "-0.5",
    "3d",
    "1,204",
    "inf",
    "NaN",
    "",
    "1e30",
    None,
]

SOURCES = [
    "import pad from 'pad';\nexport const f = (a) => a ? pad(a) : a.padStart(2);\n",
    'const { get } = require("get/lib")\r\nfunction g(x) {\r\n  if (x && y) { return get(x) }\r\n}\r\n',
    "\ufeff#!/usr/bin/env node\r// require('leaf')\rimport('@s/clone/deep');\rfetch(`a\r${b || c}`)",
    "export * from './near'; import 'node:fs'; class A { m() { for (;;) { try {} catch {} }",
    "/* only a comment */",
    "",
    None,
]
EDGE_CASE_MANIFESTS = [
    '{"dependencies": {"pad": "1.0.0", "get": "*", "pad": "^1.0.0"}, "nested": {"dependencies": {"x": "1"}}}',
    '{"dependencies": {"leaf": "1.0.0"}, "dependencies": {"hub": "1.0.0", " a\\"b\\\\": "\'"}}',
    ' {"dependencies": ["a", "b", "a"], "devDependencies": "{\\"x\\": \\"1\\"}"}\n',
    '{"dependencies": null, "devDependencies": 3}',
    '{"dependencies": {"link0": "1.0.0"}, "devDependencies": {"ring0": "1.0.0"}}',
    '{"dependencies": {"pad": "1.0.0"}} trailing',
    '{"dependencies": {"pad": "1.0.0",}}',
    "{'dependencies': {'pad': '1.0.0'}}",
    '\ufeff{"dependencies": {"pad": "1.0.0"}}',
    '{"dependencies": {"pad": NaN}}',
    '[{"dependencies": {"pad": "1.0.0"}}]',
    "",
    None,
]
FOLDERS = [
    "",
    "src/",
    "packages/core/",
    "packages/core/test/",
    "packages/core-utils/",
    "node_modules/x/examples/",
]
FILE_NAMES = [
    "a.js",
    ".rc.js",
    "b.jsx",
    "c.ts",
    "d.tsx",
    "E.JS",
    "f.mjs",
    "plot.js/readme",
    "package.json.bak",
    "test",
]


def _generate_catalog(choice):
    languages = [
        "JavaScript",
        "javascript",
        "JAVASCRIPT",
        "JavaScript",
        "JavaScript",
        "JavaScript",
        None,
        "JavaScript",
    ]
    star_counts = [900, 500, 500, 40, 40, 700, 999, 40, 10]
    creation_dates = [None, utc("2015-01-01"), utc("2021-01-02"), utc("2030-01-01")]
    return [
        (n, name, f"https://example.org/{n}", language, stars, n, 10 * n)
        + (
            choice([None, "", "2024-01-01"]),
            choice([None, "dev/x y"]),
            choice(creation_dates),
            utc("2024-10-02"),
        )
        for n, (name, language, stars) in enumerate(
            zip(REPOS, [*languages, " Go"], star_counts)
        )
    ]


def _generate_search_pages(choice):
    def make_item(name):
        return {
            "full_name": name,
            "html_url": 'https://example.org/"x"',
            "stargazers_count": choice([1, 40, 40, 2**63 - 1]),
            "forks_count": -1,
            "size": 3,
            "language": choice(
                ["JavaScript", "JavaScript", "javascript", "Go", None, 7]
            ),
            "updated_at": choice(["'2024", "", ["x"]]),
            "owner": {"full_name": "nested"},
        }

    bad_fields = [
        {"size": "3"},
        {"size": 3.0},
        {"size": 2**63},
        {"size": True},
        {"full_name": 5},
        {"html_url": None},
    ]
    bodies = [
        json.dumps(
            {
                "items": [
                    choice([None, 7, "{}", [], {}]),
                    make_item(choice(REPOS)) | override,
                    *map(make_item, names),
                ]
            }
        )
        for override in bad_fields
        for names in [[choice([*REPOS, "new/comer"]) for _ in range(4)]]
    ]
    valid = json.dumps({"items": [make_item("never/seen")]})
    bodies += [
        valid[:-1],
        valid + " x",
        valid + valid,
        f"[{valid}]",
        '{"items": {}}',
        '{"items": []}',
        "<html>",
        "",
        None,
    ]
    pages = [
        (n, utc(f"2024-10-0{1 + n % 3}"), 200, body) for n, body in enumerate(bodies)
    ]
    return [
        *pages,
        pages[0],
        (90, utc("2024-12-01"), 403, valid),
        (91, utc("2024-12-01"), None, valid),
    ]


def _generate_manifest(rng):
    sections = {
        name: {
            package: rng.choice(SPECS[:12] * 2 + SPECS)
            for package in rng.sample(PACKAGES, size)
        }
        for name, size in [
            ("dependencies", rng.randrange(6)),
            ("devDependencies", rng.randrange(3)),
        ]
    }
    return json.dumps(sections, indent=rng.choice([None, 2]))


def _generate_tree(rng, size):
    files = {
        rng.choice(FOLDERS) + rng.choice(FILE_NAMES): rng.choice(SOURCES)
        for _ in range(size)
    }
    return files | {
        f"{folder}package.json": _generate_manifest(rng)
        for folder in rng.sample(FOLDERS, 3)
    }


def _generate_repo_files(rng):
    trees = {
        repo: _generate_tree(rng, 8)
        for repo in [*REPOS, "not/listed"]
        if repo != "c/bare"
    }
    trees["big/mono"] |= _generate_tree(rng, 90) | {
        f"m{n}/package.json": text for n, text in enumerate(EDGE_CASE_MANIFESTS)
    }
    trees["only/invalid"] = {"package.json": "{", "examples/x.ts": SOURCES[0]}
    rows = [
        make_source_file(repo, path, text)
        for repo, tree in trees.items()
        for path, text in tree.items()
    ]
    rows += [
        make_source_file("a/one", f"dist/{size}.js", SOURCES[1], size)
        for size in (1_000_000, 1_000_001)
    ]
    return rows + rows[::5]


def _generate_archives(rng):
    def make_members():
        return [
            (f"root/{path}", b"\xff\xfe" if text is None else text)
            for path, text in _generate_tree(rng, 8).items()
        ]

    bad_checksum = build_zip(
        ("r/a.js", "a"), ("other/b.js", "intact"), compression=zipfile.ZIP_STORED
    )
    archives = [
        ("big/mono", "2024-11-01", build_zip(("root/", ""), *make_members())),
        (
            "big/mono",
            "2024-11-01",
            build_zip(("loose.js", "a"), *make_members(), ("other/x.js", "b")),
        ),
        ("big/mono", "2024-10-01", build_zip(*make_members())),
        ("big/mono", "2024-12-01", bad_checksum.replace(b"intact", b"broken")),
        ("a/one", "2024-10-05", build_zip()),
        ("A/one", "2024-10-05", None),
        ("A/one", "2024-10-06", b""),
        (
            "b/two",
            "2024-10-05",
            build_zip(
                ("a.js", "first"),
                ("package.json", _generate_manifest(rng)),
                ("a.js", SOURCES[1]),
            ),
        ),
        ("b/two", "2024-10-09", build_zip(*make_members())[:-9]),
        ("c/bare", "2024-10-05", build_zip(*make_members())),
        ("not/listed", "2024-10-05", build_zip(*make_members())),
        ("new/comer", "2024-10-05", b"<html>Not found</html>"),
    ]
    return [
        (n, repo, "main", utc(day), content)
        for n, (repo, day, content) in enumerate(archives)
    ]


def _generate_result_files():
    csv_rows = "".join(f"r{n % 7},{n % 5},{n % 3}\n" for n in range(60))
    folders = {
        "plain": {
            "summary.csv": '\ufeff a ,b,a,\r\n1,"x,""y""\nz",3,4\r\n\r\n  \n5\n1,2,3,4,\n'
            'NA,"null", NA,5" disk\n"a"b,7e0',
            "summary.JSON": "[{}]",
            "dependencies_cve.csv": "Repo,deps,vuln\n" + csv_rows,
            "a_cve.json": '{"n": 1, "z": [{"repository": 5, "cves": [" A ", null, "\'B\'", 7]}, {"cves": 1.50}],'
            ' "b": [1]}',
            "top_vulnerable.csv": "x\n1\n",
            "one.column.csv": 'x\nNA\n" "\n1e999\n',
            "notes.txt": "x",
            "old/x.csv": "a\n1\n",
            ".csv": "a\n1\n",
        },
        "Rún 2/=%": {
            "x.csv": "a\n1\n",
            "x.json": '{"a": {"b ": {"c": true}, "e": {}}, "a.b .c": "last", " k ": null, "s": "\\u00e9\\n"}',
            "X.csv": "only,header",
            "y.csv": "a\n2\n",
            "y.json": "[1]",
            "CVE.json": '[{"full_name": "r", "Vulnerable_Deps": 2.9, "vuln": 9, "deps": [1],'
            ' "cve_count": "[A, \'B\']"},'
            ' {"full_name": null, "Vulnerable_Deps": true, "deps": " 4 ", "path_usado": "p", "cve_count": false}]',
            "scalar.json": "42",
            "hollow.json": '{"z": [], "b": [{"a": 2}]}',
        },
        "headers": {
            "cve.csv": "repo,Repo,cves,path_usado\n",
            "cves_exploded.json": '{"a": 1}',
            "no_columns.json": "[{}, {}]",
        },
        "broken": {
            "open.csv": 'a,b\n1,"never closed\n',
            "latin.csv": "é".encode("latin-1"),
            "blank.csv": "\ufeff \r\n",
            "null.csv": None,
            "marked.json": "\ufeff[]",
            "nan.json": '[{"a": NaN}]',
            "two.json": "{} {}",
            "null.json": None,
        },
        "run 1": {
            "summary.csv": "repo,lines_of_code,size_kb\na,1,5\nb,unknown,6\na,2,7\n,3,8\nc,4,9"
        },
        "run 2": {
            "summary.json": '[{"repo": "a", "lines_of_code": "7"}, {"repo": "b", "size_kb": 1.5}, {}]'
        },
        "run 3": {
            "summary.csv": "size_kb, repo \n1,c\n2,a",
            "old_summary.csv": "repo\nb",
        },
        "barren": {"chart.png": b"\x89PNG"},
    }
    files = [
        (folder, name, content)
        for folder, entries in folders.items()
        for name, content in entries.items()
    ]
    return [
        (
            n,
            folder,
            name,
            utc("2024-01-01"),
            content.encode() if isinstance(content, str) else content,
        )
        for n, (folder, name, content) in enumerate(files)
    ]


def _generate_audit_records(rng):
    choice, rows = rng.choice, []
    for record_id in rng.sample(range(10_000), 400):
        ids = rng.sample(IDS, choice([0, 0, 1, 1, 2, 6]))
        cve_values = [
            json.dumps([*ids, None, " "]),
            str([*ids, None]),
            ", ".join(ids * 2),
            json.dumps(ids)[:-2],
        ]
        cve_values += [" NaN", None]
        audited_at = choice(
            [utc("2023-09-30T23:59:59.999999"), utc("2024-01-01"), utc("2024-06-29")]
        )
        audited_at += timedelta(hours=12 * rng.randrange(12))
        rows.append(
            {
                "record_id": record_id,
                "repo": choice(
                    [
                        *["big/mono"] * 5,
                        *REPOS,
                        None,
                        "",
                        f"rare/{rng.randrange(40)}",
                        f"rare/{record_id}",
                    ]
                ),
                "audited_at": audited_at,
                "received_at": audited_at + timedelta(days=choice([0, 0, 300])),
                "stars": choice([None, -1, 0, 99, 100, 1_000, 10_000]),
                "forks": choice([None, 5]),
                "dependencies": choice(COUNTS + ["3"] * 12),
                "dev_dependencies": "4",
                "vulnerable_deps": choice(COUNTS + [None] * 12),
                "cves": choice(cve_values),
                "cves_array": choice(
                    [None, None, [], [*ids, None, "", "''", " 'é'\t"]]
                ),
                "path_usado": choice([None, "", ' a,"b"\\', "x\r\ny\rz\n"]),
                "size_kb": choice([None, -5, rng.randrange(5_000), rng.randrange(50)]),
                "lines_of_code": choice(
                    [None, rng.randrange(90_000), rng.randrange(900)]
                ),
                "avg_complexity": choice(
                    [
                        None,
                        float("nan"),
                        float("inf"),
                        -1.0,
                        0.0,
                        *[1 + rng.random()] * 9,
                    ]
                ),
            }
        )
    return rows + rows[::9]


def _generate_registry(rng):
    choice = rng.choice
    releases = [(package, version) for package in PACKAGES for version in VERSIONS]
    dates = [None, utc("2020-01-01T06:00"), utc("2022-05-05")]
    package_versions = [
        (*release, choice(dates)) for release in rng.sample(releases, 62)
    ]
    edges = [(*choice(releases), *choice(releases)) for _ in range(85)]
    edges += [
        (*choice(releases), "hub", choice(["1.0.0", "1.0.0", None])) for _ in range(30)
    ]
    # Add a long dependency chain and two cycles connected by a separate path.
    links = [(f"link{n}", f"link{n + 1}") for n in range(14)] + [
        ("link14", "leaf"),
        ("loop", "loop"),
    ]
    links += [(f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)] + [
        ("ring4", "between"),
        ("between", "a"),
    ]
    links += [("a", "z"), ("z", "a"), ("z", "z"), ("z", "link11")]
    edges += [(package, "1.0.0", dependency, "1.0.0") for package, dependency in links]
    return package_versions, edges + edges[::7]


def _generate_advisories(rng):
    choice = rng.choice

    def make_affected_range():
        return (
            choice(PACKAGES),
            choice([None, "0", "0.1.0", "1.2.0", "1.9.0"]),
            choice([*VERSIONS, None]),
        )

    severities = [None, "low", "HIGH", " critical", "Moderate"]
    aliases = [None, [], [None, ""], ["ADV-1"], ["ALIAS", "adv-1"]]
    stored = [
        (
            f"ADV-{rng.randrange(8)}",
            *make_affected_range(),
            choice(severities),
            choice(aliases),
            None,
        )
        for _ in range(12)
    ]
    alias_chain = rng.sample(range(30), 30)
    stored += [
        (f"N{src}", "unused", None, None, None, [f"N{dst}"], None)
        for src, dst in zip(alias_chain, alias_chain[1:])
    ]
    stored.append(
        ("ADV-LEAF", "leaf", "1.0.0", "1.0.1", "critical", ["ADV-LEAF"], None)
    )
    updates = [
        (
            n,
            f"ADV-{rng.randrange(3, 14)}",
            utc(f"2024-10-0{choice([1, 2, 3])}"),
            utc(f"2024-11-{30 - n % 30:02d}"),
        )
        + (choice([None, False, False, True]), choice(severities))
        + (
            choice(
                [
                    None,
                    [],
                    [None, (None, None, None)],
                    *[[make_affected_range(), make_affected_range()] * 2] * 6,
                ]
            ),
        )
        for n in rng.sample(range(100), 36)
    ]
    return stored + stored[:3], updates + updates[::6]


def tables():
    rng = random.Random(7)
    package_versions, package_edges = _generate_registry(rng)
    advisories, advisory_updates = _generate_advisories(rng)
    scopes = ["packages/core//", "", None, "Packages/core", "/", "src"]
    return {
        "repo_catalog": _generate_catalog(rng.choice),
        "search_pages": _generate_search_pages(rng.choice),
        "repo_files": _generate_repo_files(rng),
        "repo_archives": _generate_archives(rng),
        "repo_scopes": list(zip(REPOS, scopes)),
        "result_files": _generate_result_files(),
        "audit_records": _generate_audit_records(rng),
        "advisories": advisories,
        "advisory_updates": advisory_updates,
        "package_versions": package_versions,
        "package_edges": package_edges,
        "native_replacements": [
            ("pad", "String.prototype.padStart"),
            ("get", "fetch"),
            ("@s/clone", "structuredClone"),
        ],
    }
