"""Naive reference implementations used to verify the distributed models."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd


def average_path_length(n: int) -> float:
    return (
        n - 1
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
    )


def group_nodes_by_tree(nodes: list[dict]) -> list[dict[int, dict]]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_id"]][node["node_id"]] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def coalition_value(trees: list[dict], point, coalition) -> float:
    """Return the expected path length given only the features whose indices are in `coalition`."""

    def expected_path_length(tree: dict, node_id: int) -> float:
        node = tree[node_id]
        feature_index = node["feature_position"]
        if feature_index is None:
            return node["depth"] + average_path_length(node["n_samples"])
        if feature_index in coalition:
            return expected_path_length(
                tree, 2 * node_id + int(point[feature_index] > node["threshold"])
            )
        children = (2 * node_id, 2 * node_id + 1)
        return (
            sum(tree[c]["n_samples"] * expected_path_length(tree, c) for c in children)
            / node["n_samples"]
        )

    return sum(expected_path_length(tree, 1) for tree in trees) / len(trees)


def path_length(trees: list[dict], point) -> float:
    return coalition_value(trees, point, range(len(point)))


def shapley_values(trees: list[dict], point) -> list[float]:
    """Compute exact Shapley values by enumerating every coalition."""
    n = len(point)
    coalitions = [
        frozenset(c) for size in range(n + 1) for c in combinations(range(n), size)
    ]
    values = {
        coalition: coalition_value(trees, point, coalition) for coalition in coalitions
    }
    return [
        sum(
            (values[coalition | {i}] - values[coalition])
            / (n * math.comb(n - 1, len(coalition)))
            for coalition in coalitions
            if i not in coalition
        )
        for i in range(n)
    ]


def mean_path_lengths(points: np.ndarray, n_trees: int = 100) -> np.ndarray:
    """Return each point's mean path length in an independently trained isolation forest."""
    rng = random.Random(5)
    sample_size = min(256, len(points))
    total_lengths = np.zeros(len(points))

    def split_node(sample: np.ndarray, point_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            total_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature_index = rng.choice(splittable_features.tolist())
        threshold = rng.uniform(
            sample[:, feature_index].min(), sample[:, feature_index].max()
        )
        for compare in (np.less_equal, np.greater):
            child_indices = point_indices[
                compare(points[point_indices, feature_index], threshold)
            ]
            split_node(
                sample[compare(sample[:, feature_index], threshold)],
                child_indices,
                depth + 1,
            )

    for _ in range(n_trees):
        split_node(
            points[rng.sample(range(len(points)), sample_size)],
            np.arange(len(points)),
            0,
        )
    return total_lengths / n_trees


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten k-means++ runs."""
    rng, inertias = np.random.default_rng(5), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(50):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def mixture_densities(points: np.ndarray, responsibilities: np.ndarray) -> np.ndarray:
    """Return weighted Gaussian densities per point and component, fitted from `responsibilities`."""
    densities = []
    for weights in responsibilities.T:
        deviations = points - np.average(points, axis=0, weights=weights)
        covariance = np.cov(points.T, aweights=weights, bias=True) + 1e-3 * np.eye(
            points.shape[1]
        )
        sq_mahalanobis = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        scale = weights.mean() / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        densities.append(scale * np.exp(-sq_mahalanobis / 2))
    return np.column_stack(densities)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)
