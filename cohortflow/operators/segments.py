"""Behavioural segmentation using k-means on per-consumer action counts."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.journeys import ACTION_COUNT_COLUMNS, count_engagement_events
from cohortflow.sources.scratch import materialize

_MAX_ITERATIONS = 1_000
# Round centroids to this many decimals so that floating-point summation order can't change segment assignments.
_DECIMALS = 9


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the squared ``distance`` and ``position`` of the centroid nearest to a row's ``log1p`` action counts."""
    # Passing coordinates in an array literal keeps the generated code identical across iterations.
    point_sql = f"array({', '.join(f'log1p({name})' for name in ACTION_COUNT_COLUMNS)})"
    squared_diffs_sql = (
        f"zip_with({point_sql}, centre, (own, other) -> pow(own - other, 2))"
    )
    candidate_sql = f"struct(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square) AS distance, number AS position)"
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids.tolist()
    )
    return F.expr(
        f"array_min(transform(array({centroids_sql}), (centre, number) -> {candidate_sql}))"
    )


def _add_kmeans_pp_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int, seed: tuple[int, int]
) -> np.ndarray:
    """Add centroids by k-means++ sampling until there are ``num_clusters`` or every point is already a centroid.

    Each point gets a hash-based sampling key, scaled by its consumer count and squared distance to the nearest
    centroid, and the lowest key is selected. Only one row per centroid is collected, regardless of input size.
    """
    while len(centroids) < num_clusters:
        point_hash = F.xxhash64(F.lit([*seed, len(centroids)]), *ACTION_COUNT_COLUMNS)
        uniform = (F.shiftrightunsigned(point_hash, 11) + 0.5) / 2**53
        squared_distance = (
            _nearest_centroid(centroids)["distance"] if len(centroids) else F.lit(1.0)
        )
        sampling_key = F.when(
            squared_distance > 10.0 ** (1 - 2 * _DECIMALS),
            -F.log(uniform) / (F.col("consumers") * squared_distance),
        )
        sampled_point = points.agg(
            F.min_by(F.array(*ACTION_COUNT_COLUMNS), sampling_key)
        ).first()[0]
        if sampled_point is None:
            break
        centroids = np.vstack([centroids, np.log1p(sampled_point)])
    return centroids


def fit_kmeans(
    points: DataFrame, centroids: np.ndarray, num_clusters: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all weighted points until convergence and return the centroids and cluster sizes.

    Missing initial centroids and those of empty clusters are sampled with k-means++.
    """
    weight = F.col("consumers")
    means = [
        F.sum(F.log1p(name) * weight) / F.sum(weight) for name in ACTION_COUNT_COLUMNS
    ]
    for iteration in range(_MAX_ITERATIONS):
        centroids = _add_kmeans_pp_centroids(
            points, centroids, num_clusters, (seed, iteration)
        )
        if not len(centroids):
            return np.zeros((1, len(ACTION_COUNT_COLUMNS))), np.zeros(1)
        clusters = np.array(
            sorted(
                points.groupBy(_nearest_centroid(centroids)["position"])
                .agg(F.sum(weight), *means)
                .collect()
            )
        )
        previous = centroids
        centroids = clusters[:, 2:].round(_DECIMALS)
        if previous.shape == centroids.shape and np.allclose(
            previous, centroids, rtol=0, atol=2 * 10.0**-_DECIMALS
        ):
            return centroids, clusters[:, 1]
    raise ArithmeticError(f"the segments did not settle in {_MAX_ITERATIONS} passes")


def behaviour_segments(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each engaged consumer's action counts and ``segment``, numbered from 1 by descending size.

    Consumers with identical counts are clustered as one weighted point. Sampling uses hashes of the
    points, so the result doesn't depend on how the data is partitioned.
    """
    consumers = materialize(count_engagement_events(events).drop("event_count"))
    points = materialize(
        consumers.groupBy(*ACTION_COUNT_COLUMNS).agg(F.count("*").alias("consumers"))
    )
    centroids, cluster_sizes = fit_kmeans(
        points, np.zeros((0, len(ACTION_COUNT_COLUMNS))), num_segments, seed
    )
    segment_ids = np.argsort(np.argsort(-cluster_sizes, kind="stable")) + 1
    return consumers.withColumn(
        "segment", F.lit(segment_ids.tolist())[_nearest_centroid(centroids)["position"]]
    )
