"""Two-stage k-means that is robust to initialisation.

A single run often wastes a cluster on a few outliers, and restarts would multiply the passes over the data.
Instead, Spark fits many micro-clusters once, and the restarts cluster only their centroids, weighted by size.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESTARTS = 30
MAX_ITERATIONS = 50


def cluster(
    points: DataFrame, max_clusters: int, small_clusters: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster `points` by `features`. Return them with a `cluster_id` column, and up to `max_clusters` centroids."""
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=small_clusters, maxIter=8, seed=1, solver="row", predictionCol="small"
    ).fit(points)
    micro_centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(micro_centroids)], dtype=float)
    rng = np.random.default_rng(seed=1)
    runs = (
        _run_weighted_kmeans(micro_centroids, sizes, max_clusters, rng)
        for _ in range(RESTARTS)
    )
    _, assignments, centroids = min(runs, key=lambda run: run[0])
    cluster_id = F.lit(assignments.tolist())[F.col("small")]
    return (
        model.transform(points).withColumn("cluster_id", cluster_id).drop("small"),
        centroids,
    )


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run weighted k-means++ once and return the cost, cluster assignments and centroids."""
    centroids, seeding_weights = points[:0], weights
    while len(centroids) < max_clusters and seeding_weights.sum() > 1e-12:
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=seeding_weights / seeding_weights.sum())
                ],
            ]
        )
        seeding_weights = weights * _squared_distances(points, centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        member_weights = weights * (
            assignments == np.unique(assignments[weights > 0])[:, None]
        )
        prev_centroids = centroids
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(prev_centroids, centroids):
            break
    distances = _squared_distances(points, centroids)
    return weights @ distances.min(axis=1), distances.argmin(axis=1), centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(
        centroids
    ).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ centroids.T, 0.0)
