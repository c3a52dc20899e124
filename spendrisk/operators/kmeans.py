"""K-means with restarts, in a few passes over the data.

MLlib's k-means has no restarts, and its result depends on the partitioning. This implementation
uses k-means|| (Bahmani et al., 2012) with hash-based sampling to draw candidates from all points,
and initialises each restart from them. All restarts then share each pass of Lloyd's algorithm over
the full dataset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.config import SEED
from spendrisk.functions.sql_text import uniform
from spendrisk.operators.vectors import create_rng, sum_over_batches, to_matrix
from spendrisk.session import materialize_with_metric

# Converged once updating the centroids would reduce the inertia by at most this fraction.
_MIN_IMPROVEMENT = 1e-3
_SEEDING_ROUNDS = 2
_SAMPLES_PER_CLUSTER = 40


def fit_kmeans(
    points: DataFrame,
    dimensions: int,
    k: int,
    seed: int = SEED,
    restarts: int = 10,
    max_iterations: int = 300,
    tolerance: float = 0.1,
) -> np.ndarray:
    """Return the centroids of `k` non-empty clusters, or one per distinct point if there are fewer.

    At convergence, each centroid is within `tolerance` of the mean of its assigned points. The
    restart with the lowest inertia is returned.
    """
    weighted_df = points.groupBy("point").agg(F.expr("double(count(*)) AS weight"))
    weighted_df, n_distinct = materialize_with_metric(weighted_df)
    if n_distinct <= k:
        return np.array(sorted(row.point for row in weighted_df.collect())).reshape(
            -1, dimensions
        )

    centroids = _seed_restarts(weighted_df, k, restarts, seed, max_iterations)
    inertias = np.full(restarts, np.inf)
    is_active = np.ones(restarts, bool)
    for _ in range(max_iterations):
        active_runs = np.flatnonzero(is_active)
        for run, stats in zip(
            active_runs, _aggregate_cluster_stats(weighted_df, centroids[active_runs])
        ):
            sizes, inertias[run] = stats[:, 0], stats[:, 1].sum()
            if sizes.min() == 0:
                centroids[run, sizes.argmin()] = _find_farthest_point(
                    weighted_df, centroids[run]
                )
                continue
            means = stats[:, 2:] / sizes[:, None]
            sq_shifts = np.square(means - centroids[run]).sum(axis=1)
            if (
                sq_shifts.max() <= tolerance**2
                and sizes @ sq_shifts <= _MIN_IMPROVEMENT * inertias[run]
            ):
                is_active[run] = False
            else:
                centroids[run] = means
        if not is_active.any():
            break
    return centroids[inertias.argmin()]


def nearest_centroid(centroids: np.ndarray, point: str) -> Column:
    """Return `struct(index, distance)` for the centroid nearest to the `point` column."""

    @F.arrow_udf("index int, distance double")
    def find_nearest(points: pa.Array) -> pa.Array:
        indices, sq_distances = _nearest(to_matrix(points), centroids)
        fields = {"index": indices.astype(np.int32), "distance": np.sqrt(sq_distances)}
        return pa.record_batch(fields).to_struct_array()

    return find_nearest(point)


def _seed_restarts(
    weighted_df: DataFrame, k: int, restarts: int, seed: int, max_iterations: int
) -> np.ndarray:
    """Compute the initial centroids for each restart using k-means||.

    Each round samples points with probability proportional to weight times squared distance from
    the existing candidates. Each candidate is then replaced by the mean and total weight of its
    assigned points.
    """
    candidates = []
    for round_index in range(_SEEDING_ROUNDS):
        sampling_weight = F.col("weight")
        if candidates:
            sampling_weight *= (
                nearest_centroid(np.array(candidates), "point")["distance"] ** 2
            )
        sort_key = F.try_divide(
            F.expr(f"-ln({uniform(f'{seed}L', round_index, 'point')})"), sampling_weight
        )
        keyed_df = weighted_df.select(sort_key.alias("wait"), "point")
        sampled_rows = keyed_df.orderBy(F.asc_nulls_last("wait"), "point").take(
            _SAMPLES_PER_CLUSTER * k
        )
        candidates += [row.point for row in sampled_rows]

    [stats] = _aggregate_cluster_stats(weighted_df, np.unique(candidates, axis=0)[None])
    stats = stats[stats[:, 0] > 0]
    means = stats[:, 2:] / stats[:, :1]
    weights = stats[:, 0]
    rngs = (create_rng(seed, run) for run in range(restarts))
    return np.stack(
        [_recluster(means, weights, rng, k, max_iterations) for rng in rngs]
    )


def _aggregate_cluster_stats(
    weighted_df: DataFrame, centroid_sets: np.ndarray
) -> np.ndarray:
    """Aggregate the cluster statistics for every set of centroids in a single pass."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["point"])
        weights = batch["weight"].to_numpy()
        return np.stack(
            [
                _compute_cluster_stats(points, weights, centroids)
                for centroids in centroid_sets
            ]
        )

    n_sets, k, dimensions = centroid_sets.shape
    return sum_over_batches(
        weighted_df, compute_batch_stats, (n_sets, k, dimensions + 2)
    )


def _find_farthest_point(weighted_df: DataFrame, centroids: np.ndarray) -> list[float]:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster."""
    distance = nearest_centroid(centroids, "point")["distance"]
    return weighted_df.agg(F.max(F.struct(distance, "point"))["point"]).first()[0]


def _nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    origin = np.median(centroids, axis=0)
    shifted = centroids - origin
    indices = (
        np.square(shifted).sum(axis=1) - (points - origin) @ (2 * shifted.T)
    ).argmin(axis=1)
    offsets = points - centroids[indices]
    return indices, np.einsum("ij,ij->i", offsets, offsets)


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: total weight, inertia, then the weighted coordinate sums."""
    indices, sq_distances = _nearest(points, centroids)
    columns = (1.0, sq_distances, *points.T)
    return np.stack(
        [np.bincount(indices, weights * c, len(centroids)) for c in columns], axis=1
    )


def _recluster(
    points: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
    k: int,
    max_iterations: int,
) -> np.ndarray:
    """Reduce the weighted candidates to `k` with greedy k-means++ followed by Lloyd's algorithm."""
    centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    sq_distances = _nearest(points, centroids)[1]
    while len(centroids) < k:
        sampling_weights = weights * sq_distances if sq_distances.any() else weights
        trials = points[
            rng.choice(
                len(points),
                2 + int(np.log(k)),
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        trial_sq_distances = np.stack(
            [np.minimum(sq_distances, _nearest(points, t[None])[1]) for t in trials]
        )
        best = (trial_sq_distances @ weights).argmin()
        centroids, sq_distances = (
            np.vstack([centroids, trials[best]]),
            trial_sq_distances[best],
        )

    previous_inertia = np.inf
    for _ in range(max_iterations):
        stats = _compute_cluster_stats(points, weights, centroids)
        sizes, inertia = stats[:, :1], stats[:, 1].sum()
        centroids = np.divide(stats[:, 2:], sizes, out=centroids, where=sizes > 0)
        if inertia >= previous_inertia * (1 - _MIN_IMPROVEMENT / 100):
            break
        previous_inertia = inertia
    return centroids
