"""Unsupervised session clustering and anomaly detection."""

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_type_counts
from shoptrail.operators.sequences import (
    session_steps,
    filter_valid_times,
    with_next_step,
)
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.runtime import run_in_parallel
from shoptrail.sources.scratch import materialize, materialize_with_metrics
from shoptrail.sources.tables import read_actions

_SIZE_FEATURES = (
    "visit_length",
    "step_length",
    "search_rows",
    "click_rows",
    "order_rows",
)
_CADENCE_FEATURES = ("pause_length", "pause_spread", "instant_steps", "page_repeats")
# Sentinel for a null page id, so those actions still count towards the cadence features.
_NO_PAGE = -1

_KMEANS_RUNS = 3
# Sessions beyond this distance in the initial fit are excluded when the baseline is refitted.
_MAX_INLIER_DISTANCE = 6.0


def session_behaviour_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster sessions with k-means on five log-transformed, standardized size features.

    Many sessions have identical features, so training uses the distinct points weighted by session
    count. Cluster ids are ordered from least to most active.
    """
    sessions, metrics = materialize_with_metrics(
        _compute_session_size_features(read_actions(spark, data_dir)),
        sessions=F.count("*"),
        means=F.array(*[F.avg(F.log1p(name)) for name in _SIZE_FEATURES]),
        spreads=F.array(*[F.stddev_pop(F.log1p(name)) for name in _SIZE_FEATURES]),
    )
    if not metrics["sessions"]:
        return sessions.withColumn("cluster_id", F.lit(0))
    scaled_features = {
        f"{name}_axis": (F.log1p(name) - mean) / max(stddev, 1e-6)
        for name, mean, stddev in zip(
            _SIZE_FEATURES, metrics["means"], metrics["spreads"]
        )
    }
    points = (
        sessions.groupBy(*_SIZE_FEATURES)
        .count()
        .withColumn("features", array_to_vector(F.array(*scaled_features.values())))
    )
    centroids = sorted(
        _fit_best_centroids(
            materialize(points.sortWithinPartitions(*_SIZE_FEATURES)), clusters, seed
        ),
        key=sum,
    )

    distances = [
        _squared_norm_sql(
            [f"{name} - {value}D" for name, value in zip(scaled_features, centroid)]
        )
        for centroid in centroids
    ]
    return (
        sessions.withColumns(scaled_features)
        .withColumn("distances", F.array(*map(F.expr, distances)))
        .selectExpr(
            *sessions.columns,
            "int(array_position(distances, array_min(distances)) - 1) as cluster_id",
        )
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's anomaly score and identify its most anomalous feature.

    The score is the Mahalanobis distance over the size and cadence features, so it also detects
    multivariate outliers, such as a moderately sized session with unusually regular action intervals.
    The baseline is fitted on all sessions, then refitted without the outliers from that first fit.
    """
    actions = read_actions(spark, data_dir)
    cadence_features = (
        with_next_step(
            session_steps(
                filter_valid_times(actions).fillna(_NO_PAGE, "page_id"), "page_id"
            )
        )
        .withColumn("pause", F.expr("log1p(next_second - second)"))
        .groupBy("session_id")
        .agg(
            F.avg("pause").alias("pause_length"),
            F.stddev_pop("pause").alias("pause_spread"),
            F.expr("log1p(count_if(next_second - second <= 1)) as instant_steps"),
            F.expr("log1p(count_if(item = next_item)) as page_repeats"),
        )
    )
    log_features = {f"log_{name}": F.log1p(name) for name in _SIZE_FEATURES}
    feature_names = [*log_features, *_CADENCE_FEATURES]
    sessions = materialize(
        _compute_session_size_features(actions)
        .withColumns(log_features)
        .join(cadence_features, "session_id", "left")
        .fillna(0)
    )

    inliers = _add_anomaly_scores(sessions, sessions, feature_names).filter(
        F.col("anomaly_score") <= _MAX_INLIER_DISTANCE
    )
    scored = _add_anomaly_scores(sessions, inliers, feature_names)
    return scored.select(
        "session_id", "step_length", "visit_length", "anomaly_score", "oddest_trait"
    )


def _fit_best_centroids(
    points: DataFrame, clusters: int, seed: int
) -> list[np.ndarray]:
    """Return the lowest-cost centroids of several k-means runs, since a run can waste one on a single outlier."""
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=clusters,
            seed=seed + run,
            weightCol="count",
            maxIter=100,
            tol=0.03,
            solver="row",
        )
        for run in range(_KMEANS_RUNS)
    ]
    models = run_in_parallel(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _compute_session_size_features(actions: DataFrame) -> DataFrame:
    return summarize_sessions(actions, *action_type_counts()).select(
        "session_id", *_SIZE_FEATURES
    )


def _add_anomaly_scores(
    df: DataFrame, baseline: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Add each row's Mahalanobis distance from `baseline` and the feature with the largest absolute z-score."""
    means, covariance = _compute_mean_and_covariance(baseline, feature_names)
    offsets = [f"({name} - {mean}D)" for name, mean in zip(feature_names, means)]
    whitened = [
        " + ".join(
            f"{weight}D * {offset}" for weight, offset in zip(weights[: i + 1], offsets)
        )
        for i, weights in enumerate(np.linalg.inv(np.linalg.cholesky(covariance)))
    ]
    z_scores = [
        f"named_struct('size', abs{offset} / {stddev}D, 'trait', '{name.removeprefix('log_')}')"
        for name, offset, stddev in zip(
            feature_names, offsets, np.sqrt(covariance.diagonal())
        )
    ]
    return df.selectExpr(
        "*",
        f"sqrt({_squared_norm_sql(whitened)}) as anomaly_score",
        f"greatest({', '.join(z_scores)}).trait as oddest_trait",
    )


def _compute_mean_and_covariance(
    df: DataFrame, feature_names: list[str]
) -> tuple[list[float], np.ndarray]:
    index_pairs = list(combinations_with_replacement(range(len(feature_names)), 2))
    means, pair_covariances = df.select(
        F.array(*[F.expr(f"coalesce(avg({name}), 0D)") for name in feature_names]),
        F.array(
            *[
                F.expr(
                    f"coalesce(covar_pop({feature_names[i]}, {feature_names[j]}), 0D)"
                )
                for i, j in index_pairs
            ]
        ),
    ).first()
    covariance = np.zeros((len(feature_names), len(feature_names)))
    for (i, j), value in zip(index_pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = value
    # Regularize the diagonal to keep the matrix invertible when a feature is constant.
    return means, covariance + 1e-4 * np.eye(len(feature_names))


def _squared_norm_sql(coordinates: list[str]) -> str:
    return " + ".join(f"({coordinate}) * ({coordinate})" for coordinate in coordinates)
