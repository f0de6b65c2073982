"""Cluster cells into types, such as residential or business, by their daily load profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.events import has_cell_and_time
from celltrail.functions.times import DAY, HOUR, floor_div
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_events

logger = logging.getLogger(__name__)

_HOURS = range(24)
_MAX_INIT_ATTEMPTS = 10
_MAX_ITERATIONS = 300


def build_daily_profiles(events: DataFrame) -> DataFrame:
    """Return each cell's event count, peak UTC hour and `profile` of 24 hourly shares."""
    hour = floor_div(F.col("event_time") % DAY, HOUR).alias("hour")
    counts = events.filter(has_cell_and_time()).groupBy("eci", hour).count()
    hourly_counts = [
        F.sum(F.when(F.col("hour") == h, F.col("count")).otherwise(0)) for h in _HOURS
    ]
    return (
        counts.groupBy("eci")
        .agg(
            F.sum("count").alias("event_rows"), F.array(*hourly_counts).alias("counts")
        )
        .select(
            "eci",
            "event_rows",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("event_rows")).alias(
                "profile"
            ),
        )
    )


def _assign_clusters(cells: DataFrame, n_clusters: int, first_seed: int) -> DataFrame:
    """Add `cluster_no` using k-means, retrying with the next seed if any cluster is empty."""
    k = min(n_clusters, cells.select("profile").distinct().count())
    if k < 2:
        return cells.withColumn("cluster_no", F.lit(0))
    for seed in range(first_seed, first_seed + _MAX_INIT_ATTEMPTS):
        k_means = KMeans(k=k, predictionCol="cluster_no", seed=seed, tol=5e-4)
        model = k_means.setMaxIter(_MAX_ITERATIONS).fit(cells)
        if all(model.summary.clusterSizes):
            break
    else:
        logger.warning("each of %d starts left a cluster empty", _MAX_INIT_ATTEMPTS)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning("the clusters were still moving after %d steps", _MAX_ITERATIONS)
    return model.transform(cells)


def profile_clusters(
    events: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each cell with its k-means cluster and Euclidean `distance` from the centroid."""
    cells = materialise(build_daily_profiles(events)).withColumn(
        "features", array_to_vector("profile")
    )
    clustered = _assign_clusters(cells, n_clusters, seed)
    centroid = F.array(*(F.avg(F.col("profile")[h]) for h in _HOURS))
    centroids = clustered.groupBy("cluster_no").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast at any scale: there is only one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        "eci", "event_rows", "peak_hour", "cluster_no", distance.alias("distance")
    )


def cluster_cell_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster cells into four groups by their daily load profile."""
    return profile_clusters(read_events(spark, inputs))
