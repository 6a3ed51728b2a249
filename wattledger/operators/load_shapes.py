"""Clustering of servers by daily load profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from wattledger.functions.arithmetic import array_sum
from wattledger.functions.times import HOUR, time_bucket_index
from wattledger.operators.telemetry import filter_positive_readings
from wattledger.session import materialise

HOURS = range(24)


def compute_load_profiles(readings: DataFrame) -> DataFrame:
    """Compute each server's `profile`: mean power per UTC hour, normalised by the 24-hour mean.

    Excludes readings whose average exceeds their reported maximum, and servers missing any hour.
    """
    watts = col("averageconsumedwatts")
    hourly_means = col("hours.watts")
    return (
        filter_positive_readings(readings)
        .filter(watts <= col("maxconsumedwatts"))
        .groupBy(
            "servername",
            pmod(time_bucket_index("ts", HOUR), lit(len(HOURS))).alias("hour"),
        )
        .agg(avg(watts).alias("watts"))
        .groupBy("servername")
        .agg(sort_array(collect_list(struct("hour", "watts"))).alias("hours"))
        .filter(size("hours") == len(HOURS))
        .withColumn("mean", array_sum(hourly_means) / len(HOURS))
        .withColumn("profile", transform(hourly_means, lambda x: x / col("mean")))
        .select("servername", "profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster profiles with k-means, adding `shape_id` and the Euclidean `distance` to the centroid."""
    profiles = materialise(profiles)
    # Cap k at the number of distinct profiles; k-means requires at least two clusters.
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumns({"shape_id": lit(0), "distance": lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        predictionCol="shape_id", k=num_clusters, seed=seed, maxIter=100, tol=1e-6
    )
    predictions = kmeans.fit(features).transform(features)
    centroid = array(*(avg(col("profile")[hour]) for hour in HOURS))
    # Safe to broadcast: at most `num_clusters` rows.
    centroids = broadcast(predictions.groupBy("shape_id").agg(centroid.alias("centre")))
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    return predictions.join(centroids, "shape_id").select(
        *profiles.columns, "shape_id", sqrt(array_sum(squared_diffs)).alias("distance")
    )
