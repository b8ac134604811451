"""Reference implementations of the jobs that read source trees, archives and search responses.

Individual files are parsed with the library's scanner, which ``test_javascript`` checks against known results.
"""

import hashlib
import io
import json
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from functools import cache

from repocensus.functions import javascript
from tests.helpers import read_rows, run_sql, to_tuples


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


@cache
def _read_stored_trees(data_dir):
    """Return a mapping of repository -> path -> (size, content)."""
    trees = defaultdict(dict)
    for row in read_rows(data_dir, "repo_files"):
        trees[row["repo"]][row["path"]] = row["size_bytes"], row["content"]
    return dict(trees)


@cache
def _count_code_lines(content):
    return sum(
        bool(re.sub(r'[\s"(),:;\[\]{}]', "", line))
        for line in javascript.mask(content).split("\n")
    )


def _is_source(path, size, content):
    return (
        path.endswith((".js", ".jsx", ".ts", ".tsx"))
        and size <= 1_000_000
        and content is not None
    )


@cache
def _compute_file_complexities(path, size, content):
    if not _is_source(path, size, content):
        return []
    code = javascript.mask(content, jsx=not path.endswith(".ts"))
    return javascript.function_complexities(
        code, typescript=path.endswith((".ts", ".tsx"))
    )


def _get_manifest_sections(tree, name):
    manifests = {
        path: parse_strict_json(text)
        for path, (_, text) in tree.items()
        if path.split("/")[-1] == "package.json"
    }
    return {
        path: manifest.get(name)
        for path, manifest in manifests.items()
        if isinstance(manifest, dict)
    }


def _count_dependencies(tree, name):
    return sum(
        len(section)
        for section in _get_manifest_sections(tree, name).values()
        if isinstance(section, dict | list)
    )


def _get_declared_dependencies(tree):
    return {
        (path, kind, package): spec if isinstance(spec, str) else None
        for kind, name in [("runtime", "dependencies"), ("dev", "devDependencies")]
        for path, section in _get_manifest_sections(tree, name).items()
        if isinstance(section, dict)
        for package, spec in section.items()
    }


def _compute_tree_complexities(tree):
    return [
        value
        for path, file in tree.items()
        for value in _compute_file_complexities(path, *file)
    ]


def _compute_metrics(tree):
    lines = sum(
        _count_code_lines(text)
        for path, (_, text) in tree.items()
        if path.endswith(".js") and text is not None
    )
    complexities = _compute_tree_complexities(tree)
    return (
        lines,
        sum(complexities) / len(complexities) if complexities else 0.0,
        _count_dependencies(tree, "dependencies"),
    )


def _read_catalog(data_dir, language=None):
    return {
        row["full_name"]: (row["stargazers_count"], row["forks_count"], row["size"])
        for row in read_rows(data_dir, "repo_catalog")
        if language in (None, (row["language"] or "").lower())
    }


def repo_metrics(data_dir, language=None):
    trees = _read_stored_trees(data_dir)
    return [
        (repo, *stats, *_compute_metrics(trees.get(repo, {})))
        for repo, stats in _read_catalog(data_dir, language).items()
    ]


def collect_summary(data_dir):
    return sorted(
        repo_metrics(data_dir, "javascript"), key=lambda row: (-row[1], row[0])
    )[:5]


def metric_series(data_dir):
    for row in repo_metrics(data_dir, "javascript"):
        yield from [
            (row[0], "lines_of_code", float(row[4])),
            (row[0], "avg_complexity", row[5]),
        ]


def file_code_lines(data_dir):
    for repo, tree in _read_stored_trees(data_dir).items():
        for path, (_, text) in tree.items():
            if path.endswith(".js"):
                yield repo, path, (
                    None if text is None else _count_code_lines(text)
                ), text is None


def repo_code_lines(data_dir):
    trees = _read_stored_trees(data_dir).items()
    return [
        (repo, _compute_metrics(tree)[0])
        for repo, tree in trees
        if any(path.endswith(".js") for path in tree)
    ]


def function_complexity(data_dir):
    for repo, tree in _read_stored_trees(data_dir).items():
        for path, file in tree.items():
            yield from (
                (repo, path, *entry)
                for entry in enumerate(_compute_file_complexities(path, *file))
            )


def repo_avg_complexity(data_dir):
    for repo, tree in _read_stored_trees(data_dir).items():
        if any(_is_source(path, size, "") for path, (size, _) in tree.items()):
            yield repo, len(_compute_tree_complexities(tree)), _compute_metrics(tree)[1]


def _iter_scoped_trees(data_dir, language=None):
    scopes = {
        row["repo"]: (row["path_usado"] or "").rstrip("/")
        for row in read_rows(data_dir, "repo_scopes")
    }
    for repo in _read_catalog(data_dir, language):
        scope, tree = scopes.get(repo) or None, _read_stored_trees(data_dir).get(
            repo, {}
        )
        yield repo, scope, {
            path: file
            for path, file in tree.items()
            if not scope or path.startswith(f"{scope}/")
        }


def scoped_repo_metrics(data_dir):
    for repo, scope, tree in _iter_scoped_trees(data_dir):
        yield repo, scope, len(tree), *_compute_metrics(tree), _count_dependencies(
            tree, "devDependencies"
        )


def _split_tree(tree, key_func):
    groups = defaultdict(dict)
    for path, file in tree.items():
        groups[key_func(tree, path.split("/")[:-1])][path] = file
    return groups.items()


def monorepo_package_metrics(data_dir):
    def find_package_root(tree, folders):
        while folders and "/".join([*folders, "package.json"]) not in tree:
            folders.pop()
        return "/".join(folders)

    for repo, tree in _read_stored_trees(data_dir).items():
        yield from (
            (repo, name, len(files), *_compute_metrics(files))
            for name, files in _split_tree(tree, find_package_root)
        )


def code_area_breakdown(data_dir):
    def classify_area(_, folders):
        if "node_modules" in folders:
            return "vendored"
        if {"test", "tests", "__tests__"} & set(folders):
            return "tests"
        return "examples" if "examples" in folders else "core"

    for repo, tree in _read_stored_trees(data_dir).items():
        total_lines = _compute_metrics(tree)[0]
        for area, files in _split_tree(tree, classify_area):
            yield repo, area, len(files), *_compute_metrics(files), (
                _compute_metrics(files)[0] / total_lines if total_lines else None
            )


def complexity_hotspots(data_dir):
    for repo, tree in _read_stored_trees(data_dir).items():
        complexities = {
            path: values
            for path, file in tree.items()
            if (values := _compute_file_complexities(path, *file))
        }
        for rank, path in enumerate(
            sorted(complexities, key=lambda path: (-sum(complexities[path]), path))[
                :10
            ],
            1,
        ):
            values = complexities[path]
            yield repo, rank, path, len(values), sum(values), max(values), sum(
                values
            ) / sum(_compute_tree_complexities(tree))


def approx_complexity_quantiles(data_dir):
    languages = {
        row["full_name"]: row["language"] for row in read_rows(data_dir, "repo_catalog")
    }
    by_language = defaultdict(list)
    for repo, _, _, value in function_complexity(data_dir):
        by_language[
            "unknown" if languages.get(repo) is None else languages[repo].lower()
        ].append(value)
    for language, values in by_language.items():
        quantiles = (
            sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in (50, 90, 99)
        )
        yield language, len(values), sum(values) / len(values), max(values), *quantiles


def _extract_imports(path, content):
    code = javascript.mask(content, jsx=not path.endswith(".ts"), keep_strings=True)
    tokens = ["", "", "", *re.findall(r'"[^"]*"|[\w$]+|\.\.\.|\S', code), ""]
    for i, token in enumerate(tokens):
        is_call = (
            tokens[i - 2 : i] in (["require", "("], ["import", "("])
            and tokens[i - 3] != "."
        )
        if token[:1] == '"' and (
            tokens[i - 1] in ("from", "import") or is_call and tokens[i + 1] == ")"
        ):
            name = token[1:-1]
            if name and not name.startswith((".", "/", "node:")):
                yield "/".join(name.split("/")[: 2 if name[0] == "@" else 1])


def library_usage(data_dir):
    for repo, tree in _read_stored_trees(data_dir).items():
        sources = (
            (path, file[1]) for path, file in tree.items() if _is_source(path, *file)
        )
        import_counts = Counter(
            package for source in sources for package in set(_extract_imports(*source))
        )
        declared = {package for _, _, package in _get_declared_dependencies(tree)}
        for package in declared | set(import_counts):
            status = (
                "unused"
                if not import_counts[package]
                else "used" if package in declared else "undeclared"
            )
            yield repo, package, import_counts[package], status


def removable_dependencies(data_dir):
    dependency_graph = defaultdict(set)
    advisories_by_release = defaultdict(set)
    for edge in read_rows(data_dir, "package_edges"):
        dependency_graph[edge["package"], edge["version"]].add(
            (edge["dep_package"], edge["dep_version"])
        )
    for row in run_sql(data_dir, "affected_releases").to_pylist():
        advisories_by_release[row["package"], row["version"]].add(row["advisory_id"])

    depths = defaultdict(lambda: defaultdict(dict))
    for repo, _, kind, package, _, version in to_tuples(
        run_sql(data_dir, "resolve_version_ranges")
    ):
        visited, frontier, depth = set(), {(package, version)}, 0
        while frontier and kind == "runtime":
            for advisory_id in set().union(
                *(advisories_by_release[release] for release in frontier)
            ):
                depths[repo][package][advisory_id] = min(
                    depth, depths[repo][package].get(advisory_id, depth)
                )
            visited |= frontier
            frontier, depth = (
                set().union(*(dependency_graph[release] for release in frontier))
                - visited,
                depth + 1,
            )

    for repo, by_package in depths.items():
        files = (
            (path, content)
            for path, (_, content) in _read_stored_trees(data_dir)[repo].items()
            if content
        )
        sources = (
            file for file in files if re.search(r"\.([cm][jt]s|[jt]sx?)\Z", file[0])
        )
        imported = {name for file in sources for name in _extract_imports(*file)}
        package_counts = Counter(
            advisory_id
            for advisory_depths in by_package.values()
            for advisory_id in advisory_depths
        )
        for package, advisory_depths in by_package.items():
            if package not in imported:
                yield repo, package, len(advisory_depths), sum(
                    package_counts[advisory_id] == 1 for advisory_id in advisory_depths
                ), min(advisory_depths.values())


def _unzip(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            members = [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    roots = [name.split("/")[0] + "/" for name, _ in members if "/" in name] + [""]
    return {
        name[len(roots[0]) :]: data
        for name, data in members
        if name.startswith(roots[0]) and name[-1] != "/"
    }


def _try_decode(data):
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def _to_tree(files):
    return {path: (len(data), _try_decode(data)) for path, data in files.items()}


def _read_latest_archives(data_dir):
    """Map each repository to the (archive row, tree) of its latest readable archive."""
    rows = sorted(
        read_rows(data_dir, "repo_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    )
    return {
        row["repo"]: (row, _to_tree(files))
        for row in rows
        if (files := _unzip(row["content"])) is not None
    }


def scan_archives(data_dir):
    for row in read_rows(data_dir, "repo_archives"):
        files = _unzip(row["content"])
        if files is None:
            yield row["archive_id"], row["repo"], "", None, None, "unreadable"
        for path, data in (files or {}).items():
            status = "binary" if _try_decode(data) is None else "text"
            yield row["archive_id"], row["repo"], path, len(data), hashlib.sha256(
                data
            ).hexdigest(), status


def measure_archives_resumable(data_dir):
    for row in read_rows(data_dir, "repo_archives"):
        files = _unzip(row["content"])
        result = (
            ("unreadable", *[None] * 4)
            if files is None
            else ("ok", len(files), *_compute_metrics(_to_tree(files)))
        )
        yield row["archive_id"], row["repo"], *result


def source_tree_merge(data_dir):
    before = _read_stored_trees(data_dir)
    after = before | {
        repo: tree for repo, (_, tree) in _read_latest_archives(data_dir).items()
    }
    for repo, tree in after.items():
        for path in tree | before.get(repo, {}):
            old = before.get(repo, {}).get(path)
            new = tree.get(path)
            action = (
                "inserted"
                if not old
                else "deleted" if not new else "kept" if old == new else "updated"
            )
            size, text = new or (None, None)
            yield repo, path, action, size, (
                None if text is None else hashlib.sha256(text.encode()).hexdigest()
            )


def summary_incremental_refresh(data_dir):
    latest_archives = _read_latest_archives(data_dir)
    for row in repo_metrics(data_dir):
        archive, tree = latest_archives.get(row[0], (None, None))
        yield (
            (*row[:4], *_compute_metrics(tree), archive["archive_id"])
            if archive
            else (*row, None)
        )


def stream_repo_metrics(data_dir):
    catalog = _read_catalog(data_dir)
    for repo, (archive, tree) in _read_latest_archives(data_dir).items():
        yield repo, *catalog.get(repo, [None] * 3), *_compute_metrics(tree), archive[
            "archive_id"
        ], archive["fetched_at"]


def _read_before_and_after(data_dir):
    stored = _read_stored_trees(data_dir)
    return [
        (repo, stored[repo], tree)
        for repo, (_, tree) in _read_latest_archives(data_dir).items()
        if repo in stored
    ]


def _read_replacements(data_dir):
    return {
        row["package"]: row["native_api"]
        for row in read_rows(data_dir, "native_replacements")
    }


def dependency_changes(data_dir):
    replacements = _read_replacements(data_dir)
    for repo, *trees in _read_before_and_after(data_dir):
        old, new = map(_get_declared_dependencies, trees)
        for key in old | new:
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            if change != "changed" or old[key] != new[key]:
                yield repo, *key, change, old.get(key), new.get(key), replacements.get(
                    key[2]
                )


def _parse_version(version):
    version_match = re.fullmatch(r"((0|[1-9][0-9]{0,8})\.){3}", f"{version}.")
    return tuple(map(int, version.split("."))) if version_match else None


@cache
def _group_by_package(data_dir, table):
    rows_by_package = defaultdict(list)
    for row in read_rows(data_dir, table):
        rows_by_package[row["package"]].append(row)
    return rows_by_package


def _resolve_version(data_dir, package, spec):
    if _parse_version(spec):
        return spec
    candidates = filter(
        None,
        (
            _parse_version(row["version"])
            for row in _group_by_package(data_dir, "package_versions")[package]
        ),
    )
    if spec and spec[0] in "~^" and (min_version := _parse_version(spec[1:])):
        prefix_len = (
            2 if spec[0] == "~" else 1 if min_version[0] else 2 if min_version[1] else 3
        )
        candidates = (
            version
            for version in candidates
            if version >= min_version
            and version[:prefix_len] == min_version[:prefix_len]
        )
    elif spec not in ("*", "latest", ""):
        return None
    return ".".join(map(str, max(candidates, default=()))) or None


def _get_direct_releases(data_dir, tree):
    return {
        (package, _resolve_version(data_dir, package, spec))
        for (_, _, package), spec in _get_declared_dependencies(tree).items()
    }


def _match_advisories(data_dir, releases):
    return {
        (package, row["advisory_id"])
        for package, version in releases
        if (parsed_version := _parse_version(version))
        for row in _group_by_package(data_dir, "advisories")[package]
        if (_parse_version(row["introduced"]) or ())
        <= parsed_version
        < (_parse_version(row["fixed"]) or (math.inf,))
    }


def native_migration_effect(data_dir):
    replaceable_packages = set(_read_replacements(data_dir))
    for repo, *trees in _read_before_and_after(data_dir):
        old, new = (
            {
                package
                for _, kind, package in _get_declared_dependencies(tree)
                if kind == "runtime"
            }
            for tree in trees
        )
        removed_packages = sorted(replaceable_packages & old - new)
        snapshot_metrics = [
            (
                *_compute_metrics(tree),
                len(
                    {
                        advisory_id
                        for _, advisory_id in _match_advisories(
                            data_dir, _get_direct_releases(data_dir, tree)
                        )
                    }
                ),
            )
            for tree in trees
        ]
        yield repo, bool(removed_packages), removed_packages, *(
            metric for pair in zip(*snapshot_metrics) for metric in pair
        )


def study_dataset(data_dir):
    catalog = _read_catalog(data_dir)
    closure = defaultdict(set)
    for package, version, *reachable_release, _ in to_tuples(
        run_sql(data_dir, "release_closure")
    ):
        closure[package, version].add(tuple(reachable_release))
    for repo, scope, tree in _iter_scoped_trees(data_dir, "javascript"):
        findings = _match_advisories(
            data_dir,
            set().union(
                *(closure[release] for release in _get_direct_releases(data_dir, tree))
            ),
        )
        exposure = len({package for package, _ in findings}), sorted(
            {advisory_id for _, advisory_id in findings}
        )
        (stars, forks, size), (lines, complexity, dependencies) = catalog[
            repo
        ], _compute_metrics(tree)
        dependency_counts = dependencies, _count_dependencies(tree, "devDependencies")
        yield repo, stars, forks, *dependency_counts, *exposure, scope, size, lines, complexity


def study_report(data_dir):
    ranked = enumerate(
        sorted(study_dataset(data_dir), key=lambda row: (-row[5], row[0])), 1
    )
    for rank, (repo, _, _, dependencies, _, vulnerable, cves, *_) in ranked:
        ratio = vulnerable / dependencies if dependencies else None
        yield repo, dependencies, vulnerable, ratio, rank, rank <= 50, len(cves) or 1


def scan_repo_catalog(data_dir):
    for page in {
        page["response_id"]: page for page in read_rows(data_dir, "search_pages")
    }.values():
        body = parse_strict_json(page["body"])
        if (
            page["http_status"] != 200
            or not isinstance(body, dict)
            or not isinstance(body.get("items"), list)
        ):
            continue
        for position, item in enumerate(body["items"]):
            required_fields = (
                "full_name",
                "html_url",
                "stargazers_count",
                "forks_count",
                "size",
            )
            required = (
                [item.get(name) for name in required_fields]
                if isinstance(item, dict)
                else []
            )
            has_valid_types = list(map(type, required)) == [str, str, int, int, int]
            if has_valid_types and all(
                -(2**63) <= number < 2**63 for number in required[2:]
            ):
                optional = (
                    item.get(name)
                    for name in ("language", "updated_at", "default_branch")
                )
                optional_strings = (
                    value if isinstance(value, str) else None for value in optional
                )
                yield page["response_id"], position, page[
                    "fetched_at"
                ], *required, *optional_strings


def _get_latest_items(data_dir):
    sorted_items = sorted(
        scan_repo_catalog(data_dir), key=lambda item: (item[2], *item[:2])
    )
    return {item[3]: item for item in sorted_items}.values()


def star_growth(data_dir):
    observations_by_repo = defaultdict(list)
    for response_id, position, fetched_at, name, _, stars, *_ in scan_repo_catalog(
        data_dir
    ):
        observations_by_repo[name].append((fetched_at, response_id, position, stars))
    for name, observations in observations_by_repo.items():
        (first_at, *_, first_stars), (last_at, *_, stars) = min(observations), max(
            observations
        )
        days = (last_at - first_at).total_seconds() / 86_400
        yield name, first_at, last_at, stars, stars - first_stars, (
            (stars - first_stars) / days if days else None
        )


def _get_top_items(data_dir):
    javascript_items = (
        item
        for item in _get_latest_items(data_dir)
        if (item[8] or "").lower() == "javascript"
    )
    return sorted(javascript_items, key=lambda item: (-item[5], item[3]))[:5]


def catalog_upsert(data_dir):
    merged = {
        row["full_name"]: (
            *(
                value
                for name, value in row.items()
                if name not in ("repo_id", "created_at")
            ),
            "kept",
        )
        for row in read_rows(data_dir, "repo_catalog")
    }
    for (
        _,
        _,
        fetched_at,
        name,
        url,
        stars,
        forks,
        size,
        language,
        updated_at,
        branch,
    ) in _get_latest_items(data_dir):
        if name not in merged or fetched_at > merged[name][8]:
            action = "updated" if name in merged else "inserted"
            merged[name] = (
                name,
                url,
                language,
                stars,
                forks,
                size,
                updated_at,
                branch,
                fetched_at,
                action,
            )
    return merged.values()


def stream_star_leaderboard(data_dir):
    return [
        (rank, item[3], item[5], item[6], item[2])
        for rank, item in enumerate(_get_top_items(data_dir), 1)
    ]


def collect_summary_from_downloads(data_dir):
    latest_archives = _read_latest_archives(data_dir)
    for item in _get_top_items(data_dir):
        archive, tree = latest_archives.get(item[3], (None, None))
        yield item[3], *item[5:8], *(
            (*_compute_metrics(tree), archive["archive_id"]) if archive else [None] * 4
        )
