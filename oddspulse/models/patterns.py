"""Cluster markets by their intraday trading volume profile."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.models.clustering import cluster
from oddspulse.operators.series import has_volume
from oddspulse.sources.scratch import materialize

HOURS_PER_DAY = 24


def build_daily_profiles(ticks: DataFrame) -> DataFrame:
    """Compute mean volume per UTC hour, normalised to sum to 1, for markets that have traded in all 24 hours."""
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), HOURS_PER_DAY).alias("hour")
    return (
        ticks.filter(has_volume())
        .groupBy("market_uid", hour)
        .agg(F.count("*").alias("ticks"), F.avg("volume_24h").alias("volume"))
        .groupBy("market_uid")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sort_array(F.collect_list(F.struct("hour", "volume")))["volume"].alias(
                "volumes"
            ),
        )
        .filter(F.size("volumes") == HOURS_PER_DAY)
        .withColumn("total", F.aggregate("volumes", F.lit(0.0), lambda acc, x: acc + x))
        .select(
            "market_uid",
            "tick_count",
            F.transform("volumes", lambda v: v / F.col("total")).alias("profile"),
        )
    )


def cluster_trading_patterns(ticks: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profiled market to a k-means cluster and compute its squared distance to the centroid."""
    profiles = materialize(build_daily_profiles(ticks)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    else:
        assignments, _ = cluster(
            profiles, num_clusters, small_clusters=16 * num_clusters
        )
    # Recompute the centroids: the model's own lag the assignments by one iteration if it stops before converging.
    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "market_uid", "tick_count", "cluster_id", distance.alias("distance")
    )
