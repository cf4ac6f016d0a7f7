"""Cluster sensors by their daily temperature profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    pmod,
    sqrt,
    when,
)

from dayfold.functions.instants import DAY_MS, floor_div
from dayfold.storage import checkpoint_reliably

BLOCKS_PER_DAY = 6


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean temperature per block of the UTC day, centred on the average of those means.

    Sensors that lack readings for one or more blocks are dropped.
    """
    block = floor_div(pmod("timestamp", lit(DAY_MS)), DAY_MS // BLOCKS_PER_DAY)
    mean_cols = [f"mean{index}" for index in range(BLOCKS_PER_DAY)]
    block_means = [
        avg(when(col("block") == index, col("temperature"))).alias(name)
        for index, name in enumerate(mean_cols)
    ]
    daily_mean = sum(map(col, mean_cols)) / BLOCKS_PER_DAY
    return (
        readings.withColumn("block", block)
        .groupBy("id")
        .agg(count("*").alias("n_readings"), *block_means)
        .dropna(subset=mean_cols)
        .select(
            "id",
            "n_readings",
            array(*[col(name) - daily_mean for name in mean_cols]).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each sensor's k-means ``cluster_id`` and its ``distance`` from the cluster centroid.

    Poor initialisation can merge two distinct profile shapes, so the lowest-cost model of ``num_runs`` is used.
    """
    points = checkpoint_reliably(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    # Spark's k-means fails if there are fewer distinct points than clusters.
    k = min(num_clusters, points.select("profile").distinct().count())
    if k < 2:
        clustered = points.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(k=k, maxIter=100, predictionCol="cluster_id")
        models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    blocks = range(BLOCKS_PER_DAY)
    profile = col("profile")
    centroid = col("centre")
    centroids = clustered.groupBy("cluster_id").agg(
        array(*[avg(profile[i]) for i in blocks]).alias("centre")
    )
    distance = sqrt(sum((profile[i] - centroid[i]) ** 2 for i in blocks))
    # Safe to broadcast: one row per cluster.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "id", "cluster_id", distance.alias("distance"), "n_readings"
    )
