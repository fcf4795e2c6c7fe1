"""K-means clustering of customers, as a data-driven alternative to the RFM segment grid."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.operators.rfm import METRICS
from patronage.session import materialize

_AXES = ("x", "y", "z")
# With ten segments this bounds the coarse grid to 10 * 25**3 cells, most of which are empty.
_GRID_STEPS = 24


def cluster_customers(
    segments: DataFrame, tolerance: float = 0.015, max_iterations: int = 200
) -> DataFrame:
    """Return each customer's metrics and ``cluster_id``, using k-means initialised from their segments.

    The features are recency, log frequency and log spend, each min-max scaled to [0, 1]. No
    iteration can increase the sum of squared distances, so the clusters are at least as compact as
    the segments and need no random initialisation. Iteration stops once the fraction of customers
    closer to another cluster's centroid than to their own is at most ``tolerance``.
    """
    features = materialize(_scale_features(segments))
    centroids = _initialise_centroids(features, max_iterations)
    if not len(centroids):
        return features.select("customer_id", *METRICS, F.lit(0).alias("cluster_id"))
    cluster = _nearest_centroid(centroids)
    centroids, _ = _update_centroids(features, cluster, cluster)
    for _ in range(max_iterations):
        new_cluster = _nearest_centroid(centroids)
        centroids, reassigned_fraction = _update_centroids(
            features, cluster, new_cluster
        )
        if reassigned_fraction <= tolerance:
            return features.select("customer_id", *METRICS, cluster.alias("cluster_id"))
        cluster = new_cluster
    raise FitError(f"The clusters didn't settle in {max_iterations} passes.")


def _scale_features(segments: DataFrame) -> DataFrame:
    feature_cols = [
        F.col("recency").cast("double"),
        F.log("frequency"),
        F.log("monetary"),
    ]
    ranges = segments.agg(*(F.struct(F.min(c), F.max(c)) for c in feature_cols)).first()
    scaled_cols = [
        (F.lit(0.0) if low == high else (value - low) / (high - low)).alias(axis)
        for axis, value, (low, high) in zip(_AXES, feature_cols, ranges)
    ]
    return segments.select("customer_id", *METRICS, "segment", *scaled_cols)


def _initialise_centroids(
    features: DataFrame, max_iterations: int
) -> dict[int, list[float]]:
    """Warm-start the centroids with weighted k-means on coarse per-segment grid cells, to save full scans."""
    cells = (
        features.groupBy(
            "segment", *(F.floor(F.col(axis) * _GRID_STEPS) for axis in _AXES)
        )
        .agg(F.count("*").alias("size"), *(F.avg(axis).alias(axis) for axis in _AXES))
        .toArrow()
    )
    means = np.column_stack([cells[axis] for axis in _AXES])
    sizes = cells["size"].to_numpy()
    labels = np.unique(cells["segment"].to_pylist(), return_inverse=True)[1]
    centroids = []
    for _ in range(max_iterations if len(sizes) else 0):
        centroids = [
            np.average(means, 0, sizes * (labels == label))
            for label in np.unique(labels)
        ]
        previous_labels, labels = labels, ((means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (labels == previous_labels).all():
            break
    return {
        cluster_id: centroid.tolist() for cluster_id, centroid in enumerate(centroids)
    }


def _update_centroids(
    features: DataFrame, old: Column, new: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroids of the new clusters and the fraction of customers that were reassigned."""
    clusters = (
        features.select(*_AXES, old.alias("old"), new.alias("new"))
        .groupBy("new")
        .agg(
            F.array(*map(F.avg, _AXES)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("old") != F.col("new")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / sum(
        row.size for row in clusters
    )
    return {row.new: row.centre for row in clusters}, reassigned_fraction


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return the nearest centroid's ID. The point's squared norm is omitted as it doesn't affect the order."""
    candidates = ", ".join(
        f"struct({cx**2 + cy**2 + cz**2!r}D - 2 * (x * {cx!r}D + y * {cy!r}D + z * {cz!r}D)"
        f" AS distance, {cluster_id} AS number)"
        for cluster_id, (cx, cy, cz) in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).number")
