"""Deterministic k-means whose initialization and result are independent of partitioning and row order.

Spark's estimator samples its initial centroids per partition. Here each random draw is a hash of the point.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, log1p, min_by, try_divide

from peerworth.functions.draws import random_unit

MAX_PASSES = 1000
# Partial sums are merged in task completion order. Rounding hides the resulting floating-point noise.
_CENTROID_DECIMALS = 6


def nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``cluster``."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in centroid)})"
        for centroid in centroids
    )
    distance_sql = " + ".join(
        f"({name} - c[{n}]) * ({name} - c[{n}])" for n, name in enumerate(feature_cols)
    )
    return expr(
        f"array_min(transform(array({centroids_sql}), (c, n) -> struct({distance_sql} AS distance, n AS cluster)))"
    )


def fit_centroids(
    points: DataFrame, feature_cols: Sequence[str], count: int, tolerance: float
) -> np.ndarray:
    """Fit ``count`` centroids, iterating until no cluster is empty and each would move less than ``tolerance``.

    ``points`` must be a materialized table of at least ``count`` distinct points, each with a ``weight``.
    """
    centroids = np.empty((0, len(feature_cols)))
    weighted_means = [
        F.sum(col(name) * col("weight")) / F.sum("weight") for name in feature_cols
    ]
    for _ in range(MAX_PASSES):
        while len(centroids) < count:
            centroids = np.vstack(
                [centroids, _sample_next_centroid(points, feature_cols, centroids)]
            )
        clusters = points.groupBy(
            nearest_centroid(feature_cols, centroids)["cluster"].alias("cluster")
        ).agg(*weighted_means)
        new_centroids = np.array(sorted(clusters.collect()))[:, 1:].round(
            _CENTROID_DECIMALS
        )
        if (
            len(new_centroids) == count
            and np.linalg.norm(new_centroids - centroids, axis=1).max() < tolerance
        ):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"K-means was still moving after {MAX_PASSES} passes.")


def _sample_next_centroid(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> list[float]:
    """Sample a point in proportion to its weight times its squared distance to the nearest centroid (k-means++)."""
    sampling_weight = col("weight") * (
        nearest_centroid(feature_cols, centroids)["distance"] if len(centroids) else 1
    )
    exponential_key = try_divide(
        -log1p(-random_unit(len(centroids), "centre", *feature_cols)), sampling_weight
    )
    return points.agg(min_by(array(*feature_cols), exponential_key)).first()[0]
