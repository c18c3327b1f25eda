"""Cluster racks by the shape of their daily profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.functions.clock import utc_hour
from rackgauge.session import run_in_parallel
from rackgauge.sources.scratch import materialize

_HOURS = range(24)


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each rack's 24 hour-of-day means, centred on zero. Racks missing an hour are excluded."""
    return (
        readings.groupBy("source", utc_hour("event_time").alias("h"))
        .agg(F.avg("value").alias("mean"))
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_list(F.struct("h", "mean")))["mean"].alias("means"),
            F.avg("mean").alias("level"),
        )
        .filter(F.size("means") == len(_HOURS))
        .select(
            "source",
            F.transform("means", lambda mean: mean - F.col("level")).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Assign racks to ``k`` clusters with k-means, keeping the best of ``n_init`` seeded runs.

    ``swing`` is the range of a rack's profile, and ``distance`` is its squared distance from the
    cluster centroid.
    """
    profiles = materialize(profiles, "daily-profiles")
    assignments = _assign_clusters(profiles, k, n_init)
    centroid = F.array(*(F.avg(F.col("profile")[h]) for h in _HOURS))
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    # Safe to broadcast: there are at most k centroids.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "source",
        (F.array_max("profile") - F.array_min("profile")).alias("swing"),
        "cluster",
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, k: int, n_init: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(predictionCol="cluster", k=k, maxIter=50, seed=seed)
        for seed in range(n_init)
    ]
    models = run_in_parallel(
        points.sparkSession, (partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
