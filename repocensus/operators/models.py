"""Exposure and complexity models. Aggregation runs in Spark; only summary statistics are collected to the driver."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    log1p,
    sqrt,
    when,
)

from repocensus.functions.numbers import variance
from repocensus.operators.ordering import with_global_rank
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize

REGRESSORS = ("dependencies", "lines_of_code", "size_kb")
EXPOSURE_FEATURES = (
    "dependencies",
    "dev_dependencies",
    "stars",
    "forks",
    "size_kb",
    "lines_of_code",
    "avg_complexity",
    "age_years",
)
PROFILE_FEATURES = ("stars", "lines_of_code", "dependencies", "avg_complexity")

# Relative differences below this threshold are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearTrend:
    """Least-squares fit of advisory count on dependency count, with its RMSE in ``residual_spread``."""

    intercept: float
    slope: float
    residual_spread: float
    repos: int


def fit_trend(points: DataFrame) -> LinearTrend:
    """Fit the linear trend in one pass. The slope is zero if all repositories have the same dependency count."""
    x, y = "dependencies", "advisories"
    repo_count, mean_x, mean_y, variance_x, variance_y, covariance = points.agg(
        count("*"), avg(x), avg(y), variance(x), variance(y), covar_pop(x, y)
    ).first()
    if not repo_count:
        return LinearTrend(0.0, 0.0, 0.0, 0)
    slope = covariance / variance_x if variance_x else 0.0
    residual_variance = variance_y - slope * covariance
    rmse = (
        math.sqrt(residual_variance)
        if residual_variance > _ROUNDING_TOLERANCE * variance_y
        else 0.0
    )
    return LinearTrend(mean_y - slope * mean_x, slope, rmse, repo_count)


def compare_to_trend(
    points: DataFrame, trend: LinearTrend, z_threshold: float = 2.0
) -> DataFrame:
    """Add the ``expected`` advisory count and label outliers beyond ``z_threshold`` RMSEs as 'riskier' or 'safer'."""
    expected = trend.intercept + trend.slope * col("dependencies")
    residual = col("advisories") - expected
    threshold = z_threshold * trend.residual_spread or math.inf
    risk_label = (
        when(residual > threshold, "riskier")
        .when(residual < -threshold, "safer")
        .otherwise("typical")
    )
    return points.withColumns({"expected": expected, "verdict": risk_label})


@dataclass(frozen=True)
class RegressionResult:
    """Regression coefficients by term. All are None if there is no unique solution."""

    coefficients: dict[str, float | None]
    repos: int
    r_squared: float | None


def fit_complexity_model(latest_records: DataFrame) -> RegressionResult:
    """Fit an OLS regression of mean complexity on log-transformed ``REGRESSORS``, using single-pass covariances."""
    valid_records = latest_records.dropna(subset=REGRESSORS).filter(
        "avg_complexity > 0"
    )
    points = valid_records.withColumns({name: log1p(name) for name in REGRESSORS})
    columns = [*REGRESSORS, "avg_complexity"]
    covariance_expr = array(
        [
            array([variance(a) if a == b else covar_pop(a, b) for b in columns])
            for a in columns
        ]
    )
    repo_count, means, covariances = points.agg(
        count("*"), array(*map(avg, columns)), covariance_expr
    ).first()
    terms = ("intercept", *REGRESSORS)
    underdetermined_result = RegressionResult(dict.fromkeys(terms), repo_count, None)
    if repo_count < len(terms):
        return underdetermined_result
    covariances = np.array(covariances)
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    target_variance = covariances[-1, -1]
    stddevs = np.sqrt(cov_xx.diagonal())
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _ROUNDING_TOLERANCE
    ):
        return underdetermined_result
    slopes = np.linalg.solve(cov_xx, cov_xy)
    coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
    r_squared = float(slopes @ cov_xy / target_variance) if target_variance else None
    return RegressionResult(dict(zip(terms, coefficients)), repo_count, r_squared)


def build_exposure_examples(records_with_age: DataFrame) -> DataFrame:
    """Build labelled examples whose ``inputs`` hold each log-transformed feature and its missing-value indicator."""
    features_sql = ", ".join(
        f"coalesce(log1p({name}), 0), double({name} is null)"
        for name in EXPOSURE_FEATURES
    )
    return records_with_age.selectExpr(
        "record_id",
        "repo",
        "audited_at",
        "size(ids) > 0 as exposed",
        f"array({features_sql}) as inputs",
    )


def fit_exposure_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression with weak L2 regularization.

    One all-zero example per class is added as a prior, so fitting succeeds even on empty input.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        "id", array_repeat(lit(0.0), 2 * len(EXPOSURE_FEATURES))
    )
    labelled = examples.selectExpr("double(exposed) as label", "inputs").union(prior)
    training = labelled.select("label", array_to_vector("inputs").alias("features"))
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)


def score_exposure(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return predictions.select(
        "record_id",
        "repo",
        "exposed",
        vector_to_array("probability")[1].alias("probability"),
    )


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for predicted probabilities. ROC AUC is None unless both classes are present."""

    records: int
    area_under_roc: float | None
    mean_squared_error: float | None


def evaluate_predictions(predictions: DataFrame) -> ClassificationMetrics:
    """Compute MSE and exact ROC AUC (the fraction of correctly ranked positive/negative pairs; ties count half)."""
    counts_by_score = predictions.groupBy("probability").agg(
        expr("count_if(exposed) as exposed"), expr("count_if(not exposed) as clear")
    )
    metrics = with_global_rank(
        materialize(counts_by_score), col("probability"), weight="clear"
    ).selectExpr(
        "coalesce(sum(exposed + clear), 0)",
        "try_divide(sum(exposed * (rank - 1 + clear / 2)), double(sum(exposed)) * sum(clear))",
        "sum(exposed * pow(1 - probability, 2) + clear * pow(probability, 2)) / sum(exposed + clear)",
    )
    return ClassificationMetrics(*metrics.first())


def build_profile_features(latest_records: DataFrame) -> DataFrame:
    """Log-transform and standardize ``PROFILE_FEATURES`` into a ``point`` per repository, dropping incomplete rows."""
    complete_records = latest_records.dropna(subset=PROFILE_FEATURES)
    log_features = materialize(
        complete_records.select(
            "repo", *(log1p(name).alias(name) for name in PROFILE_FEATURES)
        )
    )
    moments = log_features.agg(
        *(array(avg(name), sqrt(variance(name))) for name in PROFILE_FEATURES)
    ).first()
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
    )
    return log_features.select("repo", array(*z_scores).alias("point"))


def assign_clusters(points: DataFrame, num_clusters: int, seed: int = 1) -> DataFrame:
    """Assign each point to a ``cluster`` using k-means."""
    if points.isEmpty():
        return points.withColumn("cluster", lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size and centroid."""
    centroid = array(
        *(expr(f"avg(point[{axis}])") for axis in range(len(PROFILE_FEATURES)))
    )
    return assignments.groupBy("cluster").agg(
        count("*").alias("repos"), centroid.alias("centre")
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)"
        for axis in range(len(PROFILE_FEATURES))
    )
    return join_hot_keys(assignments, centroids, ["cluster"]).selectExpr(
        "repo", "cluster", f"sqrt({squared_distance}) as distance"
    )
