"""K-means clustering of users by work pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators.activity import filter_attributed
from deskhours.operators.hours import daily_login_logout
from deskhours.workspace import materialize, store

FEATURES = ("attended_days", "mean_arrival_hours", "mean_span_hours", "active_share")
_MAX_ITERATIONS = 10_000


def build_user_features(log: DataFrame, min_days: int = 3) -> DataFrame:
    """Return ``username`` and the ``FEATURES`` for users who attended at least ``min_days`` days."""
    days = daily_login_logout(
        filter_attributed(log),
        F.count("*").alias("samples"),
        F.count_if(measures.is_active()).alias("active"),
    )
    return (
        days.groupBy("username")
        .agg(
            F.count("*").alias("attended_days"),
            (F.avg(clock.second_of_day("login")) / clock.HOUR).alias(
                "mean_arrival_hours"
            ),
            (F.avg(measures.span_seconds()) / clock.HOUR).alias("mean_span_hours"),
            (F.sum("active") / F.sum("samples")).alias("active_share"),
        )
        .filter(F.col("attended_days") >= min_days)
    )


def with_cluster(users: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Add ``cluster_id`` by running k-means on features standardized to mean 0 and variance 1.

    Training runs until the centroids converge, and raises an error if it hits the iteration limit.
    """
    users = materialize(users, "user-features")
    moments = users.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("cluster_id", F.lit(0))
    feature_vectors = users.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_id")
    model = k_means.setMaxIter(_MAX_ITERATIONS).fit(feature_vectors)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")
    return model.transform(feature_vectors).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the number of ``users`` and the feature means for each cluster."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("users"), *means)


def find_patterns(log: DataFrame, output_dir: str) -> DataFrame:
    """Return each regular user's features and cluster; write cluster summaries to ``output_dir``."""
    clustered = with_cluster(build_user_features(log))
    store(describe_clusters(clustered), f"{output_dir}/clusters")
    return clustered
