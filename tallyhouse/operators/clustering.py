"""K-means for a few numeric features, with results that are independent of partitioning.

MLlib's k-means samples its initial centroids per partition and does not support restarts. This
implementation aggregates rows into a fixed grid, runs many cheap restarts on that grid, and then
refines the best centroids on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    floor,
    lit,
    stddev_pop,
)

_MAX_CELLS = 32**3
_NUM_RESTARTS = 20
_CONVERGENCE_TOLERANCE = 1e-2
# Means are rounded to mask floating-point differences caused by summation order.
_DECIMAL_PLACES = 9


def k_means(
    table: DataFrame, features: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Add a zero-based cluster ID, after standardizing the features to mean 0 and variance 1.

    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    feature_cols = [f"_axis_{n}" for n in range(len(features))]
    stat_exprs = [array(avg(f), stddev_pop(f), F.min(f), F.max(f)) for f in features]
    stats = table.agg(*stat_exprs).first()
    if stats[0][0] is None:
        return table.withColumn(output_col, lit(0))

    scaled, bin_exprs = {}, []
    max_bin = round(_MAX_CELLS ** (1 / len(features))) - 1
    for column, feature, (mean, stddev, low, high) in zip(
        feature_cols, features, stats
    ):
        scaled[column] = (feature - mean) / stddev if high > low else lit(0.0)
        bin_exprs.append(floor((feature - low) / ((high - low) or 1.0) * max_bin))
    points = table.withColumns(scaled)

    centroids = _init_centroids(*_group_means(points, bin_exprs, feature_cols), k)
    # Every centroid move reduces inertia, so this loop and the one in _init_centroids converge.
    while True:
        means, _ = _group_means(
            points, [_nearest_centroid(feature_cols, centroids)], feature_cols
        )
        if len(means) < k:
            means = np.vstack(
                [means, *_find_farthest_point(points, feature_cols, means)]
            )
        if (
            means.shape == centroids.shape
            and np.abs(means - centroids).max() < _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = means
    return points.withColumn(
        output_col, _nearest_centroid(feature_cols, centroids)
    ).drop(*feature_cols)


def _group_means(
    points: DataFrame, group_by: Sequence[Column], feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean and row count in key order. The group count must be bounded."""
    rows = points.groupBy(*group_by).agg(count("*"), *map(avg, feature_cols)).collect()
    summary = np.array(sorted(map(tuple, rows)), dtype=float)[:, len(group_by) :]
    return summary[:, 1:].round(_DECIMAL_PLACES), summary[:, 0]


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({column} - {float(coord)!r}D, 2)"
            for column, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> list:
    """Return the point farthest from its nearest centroid, or ``[]`` if all lie on a centroid."""
    min_distance = array_min(_squared_distances(feature_cols, centroids))
    candidates = points.filter(min_distance > 100.0 ** (1 - _DECIMAL_PLACES))
    return (
        candidates.orderBy(min_distance.desc(), *feature_cols)
        .select(*feature_cols)
        .take(1)
    )


def _init_centroids(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on the weighted grid cells."""
    if len(cells) <= k:
        return cells

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        while True:
            labels = squared_distances(centroids).argmin(axis=1)
            prev_centroids = centroids.copy()
            for n in np.unique(labels):
                centroids[n] = np.average(
                    cells, axis=0, weights=weights * (labels == n)
                )
            if np.allclose(centroids, prev_centroids):
                break
        return centroids

    return min(
        map(fit, range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
