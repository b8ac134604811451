"""Test approximate and model-fitting jobs against exact results, NumPy solutions and held-out records."""

import json
import random
from datetime import timedelta

import numpy as np
import pytest

from repocensus.operators import models
from repocensus.plans import audits, security, study
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    read_rows,
    run_sql,
    settings,
    run_concurrently,
    to_tuples,
    utc,
    write_tables,
)

APPROXIMATE_JOBS = (
    security.package_criticality,
    security.approx_install_footprint,
    audits.approx_advisory_reach,
    audits.approx_exposed_repos_rollup,
)
MODEL_JOBS = (
    study.exposure_classifier,
    study.repo_profile_clusters,
    study.exposure_trend_exceptions,
)


@pytest.fixture(scope="session")
def out_dir(data_set, tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="session")
def result_of(spark, data_dir, out_dir):
    def run_job(job):
        return (
            job(spark, data_dir, out_dir) if job in MODEL_JOBS else job(spark, data_dir)
        )

    futures = run_concurrently(run_job, APPROXIMATE_JOBS + MODEL_JOBS)
    return lambda job: futures[job].result()


def read_json_output(folder):
    return [
        json.loads(line)
        for part in folder.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def record(number, advisories=0, audited_at=utc("2024-01-01"), **figures):
    """Build an audit record with synthetic advisory IDs and, by default, a repository name derived from its ID."""
    ids = [f"ID-{n}" for n in range(advisories)]
    timestamps = {"audited_at": audited_at, "received_at": audited_at}
    return {
        "record_id": number,
        "repo": f"r{number}",
        "cves_array": ids,
        **timestamps,
        **figures,
    }


def assert_estimates_close(estimated, exact, num_exact_columns, rel_tol):
    estimated, exact = sorted(to_tuples(estimated)), sorted(to_tuples(exact))
    assert [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[num_exact_columns:] == pytest.approx(
            exact_row[num_exact_columns:], rel=rel_tol
        )


def test_approx_distinct_repo_counts_are_within_tolerance(result_of, data_dir):
    assert_estimates_close(
        result_of(audits.approx_advisory_reach),
        run_sql(data_dir, "exact_advisory_reach"),
        2,
        0.05,
    )
    rollup = result_of(audits.approx_exposed_repos_rollup)
    assert_estimates_close(
        rollup, run_sql(data_dir, "exact_exposed_repos_rollup"), 2, 0.05
    )


def test_monthly_sketches_stay_small_and_accurate_at_high_cardinality(spark, tmp_path):
    records = [
        record(n, n % 2, utc(f"2024-0{1 + n % 3}-01"), repo=f"r{n % 40_000}")
        for n in range(60_000)
    ]
    rollup = audits.approx_exposed_repos_rollup(
        spark, write_tables(tmp_path, audit_records=records), tmp_path / "out"
    )
    months = [(f"2024-0{month}", 20_000, 20_000, 10_000) for month in (1, 2, 3)]
    assert_estimates_close(
        rollup,
        [*months, ("2024", 60_000, 40_000, 20_000), ("all", 60_000, 40_000, 20_000)],
        2,
        0.05,
    )
    assert all(
        len(row.repos) < 17_000
        for row in spark.read.parquet(str(tmp_path / "out/monthly_sketches")).collect()
    )


def test_approx_install_footprints_are_within_tolerance(result_of, data_dir):
    exact = run_sql(data_dir, "exact_install_footprint")
    assert_estimates_close(result_of(security.approx_install_footprint), exact, 3, 0.1)


def test_footprints_exceeding_sketch_size_converge_on_cyclic_graph(spark, tmp_path):
    edges = [(f"hub{n % 3}", "1", f"leaf{n}", "1") for n in range(9_000)]
    edges += [(f"hub{n}", "1", f"hub{(n + 1) % 3}", "1") for n in range(3)] + [
        ("app", "1", "hub0", "1")
    ]
    input_dir = write_tables(
        tmp_path,
        package_edges=edges,
        package_versions=[("app", "1", None), ("hub1", "1", None)],
    )
    exact = [("app", "1", 1, 9_004), ("hub1", "1", 3_001, 9_003)]
    assert_estimates_close(
        security.approx_install_footprint(spark, input_dir), exact, 3, 0.1
    )


def test_criticality_matches_exact_pagerank(result_of, data_dir):
    edges = {
        (row["package"], row["dep_package"])
        for row in read_rows(data_dir, "package_edges")
    }
    packages = sorted(
        {row["package"] for row in read_rows(data_dir, "package_versions")}.union(
            *edges
        )
    )
    num_nodes = len(packages)
    index_by_name = {name: n for n, name in enumerate(packages)}
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        adjacency[index_by_name[target], index_by_name[source]] = source != target
    weights = np.where(adjacency.any(axis=0), adjacency, 1)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15) / num_nodes,
    )

    actual = to_tuples(result_of(security.package_criticality))
    assert_estimates_close(
        actual, zip(packages, adjacency.sum(axis=1), scores), 2, 0.001
    )
    assert sum(score for _, _, score in actual) == pytest.approx(scores.sum())


def get_latest_audits(data_dir, *non_null_columns):
    return [
        row
        for row in run_sql(data_dir, "latest_audits").to_pylist()
        if None not in map(row.get, non_null_columns)
    ]


def test_trend_outliers_match_numpy_least_squares(result_of, data_dir, out_dir):
    rows = get_latest_audits(data_dir, "dependencies")
    x, y = (
        np.array([row[name] for row in rows]) for name in ("dependencies", "advisories")
    )
    intercept, slope = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y)[0]
    residuals = y - intercept - slope * x
    threshold = 2 * np.sqrt((residuals**2).sum() / max(len(rows), 1))
    verdicts = np.select(
        [residuals > threshold, residuals < -threshold], ["riskier", "safer"], "typical"
    )
    expected = zip(
        (row["repo"] for row in rows),
        *(column.tolist() for column in (x, y, y - residuals, verdicts)),
    )

    assert_same_rows(result_of(study.exposure_trend_exceptions), expected)
    [trend] = read_json_output(out_dir / "trend.json")
    assert (trend["intercept"], trend["slope"]) == pytest.approx((intercept, slope))


@pytest.mark.parametrize(
    "dependencies", [lambda n: 3 * n + 1, lambda n: 4], ids=["perfect fit", "constant"]
)
def test_degenerate_trends(spark, tmp_path, dependencies):
    input_dir = write_tables(
        tmp_path,
        audit_records=[
            record(n, n, dependencies=str(dependencies(n))) for n in range(49)
        ],
    )
    with settings(spark, LARGE_DATA_CONF):
        rows = study.exposure_trend_exceptions(spark, input_dir).collect()
    assert {row.verdict for row in rows} == {"typical"}
    is_constant = dependencies(0) == dependencies(1)
    expected = [24 if is_constant else row.advisories for row in rows]
    assert [row.expected for row in rows] == pytest.approx(expected, abs=1e-9)


def test_complexity_regression(spark, data_dir):
    features = ["dependencies", "lines_of_code", "size_kb"]
    rows = [
        row for row in get_latest_audits(data_dir, *features) if row["avg_complexity"]
    ]
    coefficients, r_squared = [None] * 4, None
    if rows:
        design_matrix = np.array(
            [[1, *np.log1p([row[feature] for feature in features])] for row in rows]
        )
        target = np.array([row["avg_complexity"] for row in rows])
        coefficients = np.linalg.lstsq(design_matrix, target)[0].tolist()
        r_squared = float(
            1 - (target - design_matrix @ coefficients).var() / target.var()
        )
    expected = [
        (term, value, len(rows), r_squared)
        for term, value in zip(["intercept", *features], coefficients)
    ]
    assert_same_rows(study.complexity_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("size_kb", "complexity", "intercept"),
    [
        (lambda n: n * n, lambda n: n, None),
        (lambda n: 6, lambda n: n, None),
        (lambda n: n % 5, lambda n: 0.1, 0.1),
    ],
    ids=["collinear", "constant input", "constant complexity"],
)
def test_degenerate_regressions(spark, tmp_path, size_kb, complexity, intercept):
    records = [
        record(
            n,
            dependencies=str(n % 7),
            lines_of_code=n * n,
            size_kb=size_kb(n),
            avg_complexity=complexity(n),
        )
        for n in range(1, 200)
    ]
    with settings(spark, LARGE_DATA_CONF):
        first_row = study.complexity_regression(
            spark, write_tables(tmp_path, audit_records=records)
        ).first()
    assert_same_rows([first_row], [("intercept", intercept, 199, None)])


def area_under_roc(scores, labels):
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return (differences > 0).mean() + (differences == 0).mean() / 2


def test_classifier_meets_baselines_without_label_leakage(spark, tmp_path):
    rng, records = random.Random(8), []
    for n in range(1_200):
        dependency_count = int(rng.expovariate(1 / 15))
        features = {
            "dependencies": str(dependency_count) if n % 20 else "unknown",
            "stars": rng.choice([None, n]),
        }
        records.append(
            record(
                n,
                rng.random() > 0.95**dependency_count,
                utc("2024-06-30") + timedelta(days=n % 2),
                **features,
            )
        )
    held_out = records[1::2]

    def predict_probabilities(name, rows):
        input_dir = write_tables(tmp_path / name, audit_records=rows)
        scores = study.exposure_classifier(spark, input_dir, tmp_path / name / "out")
        assert sorted(to_tuples(scores.drop("probability"))) == [
            (row["record_id"], row["repo"], bool(row["cves_array"]))
            for row in rows[1::2]
        ]
        return np.array([row[3] for row in sorted(to_tuples(scores))])

    probabilities = predict_probabilities("true", records)
    labels = np.array([bool(row["cves_array"]) for row in held_out])
    baseline_scores = np.array(
        [int(row["dependencies"].replace("unknown", "0")) for row in held_out]
    )
    train_positive_rate = np.mean([bool(row["cves_array"]) for row in records[::2]])
    assert (
        area_under_roc(probabilities, labels)
        > area_under_roc(baseline_scores, labels) - 0.02
    )
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (train_positive_rate - labels) ** 2
    )
    [metrics] = read_json_output(tmp_path / "true/out/quality.json")
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(probabilities, labels), abs=1e-3
    )

    relabelled = [
        row | {"cves_array": []} if n % 2 else row for n, row in enumerate(records)
    ]
    assert predict_probabilities("relabelled", relabelled) == pytest.approx(
        probabilities
    )


def test_classifier_scores_every_held_out_record(result_of, data_dir):
    clean_records = run_sql(data_dir, "clean_records").to_pylist()
    cutoff = utc("2024-07-01")
    expected = [
        (row["record_id"], row["repo"], bool(row["ids"]))
        for row in clean_records
        if row["audited_at"] >= cutoff
    ]
    scores = result_of(study.exposure_classifier).filter("probability between 0 and 1")
    assert_same_rows(scores.drop("probability"), expected)


def test_classifier_meets_baselines_on_held_out_sample_data(
    result_of, data_set, data_dir
):
    if not data_set.startswith("sf"):
        pytest.skip("only in the sample data does exposure depend on the inputs")
    probability_by_id = {
        row[0]: row[3] for row in to_tuples(result_of(study.exposure_classifier))
    }
    clean_records = run_sql(data_dir, "clean_records").to_pylist()
    held_out = [row for row in clean_records if row["record_id"] in probability_by_id]
    train_positive_rate = np.mean(
        [
            bool(row["ids"])
            for row in clean_records
            if row["record_id"] not in probability_by_id
        ]
    )
    probabilities = np.array([probability_by_id[row["record_id"]] for row in held_out])
    labels = np.array([bool(row["ids"]) for row in held_out])
    baseline_scores = np.array([row["dependencies"] or 0 for row in held_out])
    assert (
        area_under_roc(probabilities, labels)
        > area_under_roc(baseline_scores, labels) - 0.02
    )
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (train_positive_rate - labels) ** 2
    )


def test_profile_clusters(result_of, data_dir, out_dir):
    features = ["stars", "lines_of_code", "dependencies", "avg_complexity"]
    rows = sorted(
        get_latest_audits(data_dir, *features),
        key=lambda row: (row["lines_of_code"], row["repo"]),
    )
    assignments = {
        repo: rest for repo, *rest in to_tuples(result_of(study.repo_profile_clusters))
    }
    assert sorted(assignments) == sorted(row["repo"] for row in rows)
    assert sum(
        cluster["repos"] for cluster in read_json_output(out_dir / "clusters.json")
    ) == len(rows)
    if not rows:
        return

    log_features = np.log1p([[row[name] for name in features] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    clusters, distances = (
        np.array([assignments[row["repo"]][i] for row in rows]) for i in (0, 1)
    )
    centroid_distances = {
        c: np.linalg.norm(points - points[clusters == c].mean(axis=0), axis=1)
        for c in set(clusters)
    }
    assert distances == pytest.approx(
        [centroid_distances[cluster][i] for i, cluster in enumerate(clusters)]
    )
    if len(rows) >= 100:
        assert set(clusters) == set(range(5))
        assert (
            np.mean(
                distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
            )
            >= 0.97
        )
        assert (distances**2).sum() < sum(
            ((part - part.mean(axis=0)) ** 2).sum()
            for part in np.array_split(points, 5)
        )


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    records = [
        record(n, stars=n % 2, lines_of_code=9, dependencies="4", avg_complexity=0.1)
        for n in range(30)
    ]
    rows = study.repo_profile_clusters(
        spark, write_tables(tmp_path, audit_records=records)
    ).collect()
    assert len({(int(row.repo[1:]) % 2, row.cluster) for row in rows}) == 2
    assert [row.distance for row in rows] == pytest.approx([0] * 30)


def test_roc_auc_is_exact_for_nearly_equal_scores(spark):
    predictions = [
        (0.5, False),
        (0.500001, True),
        (0.500001, False),
        (0.500002, True),
        (0.500003, False),
    ]
    metrics = models.evaluate_predictions(
        spark.createDataFrame(predictions, "probability double, exposed boolean")
    )
    assert (metrics.records, metrics.area_under_roc) == (5, pytest.approx(3.5 / 6))
