"""Fitted components of the anomaly model. Their size is bounded by settings, not data volume."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Every task holds a copy of the forest, at about 50 bytes per node.
MAX_FOREST_NODES = 2_000_000

NODE_COLUMNS = (
    "tree_id",
    "node_id",
    "depth",
    "feature_position",
    "threshold",
    "n_samples",
)


class Centroid(NamedTuple):
    """The centre of one geographic cluster."""

    cluster_id: int
    latitude: float
    longitude: float


class FeatureScale(NamedTuple):
    """Standardisation parameters for one feature."""

    feature_position: int
    feature: str
    mean: float
    scale: float


def average_path_length(n_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of `n_samples` points."""
    n = np.maximum(n_samples, 2).astype(float)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n > 2, estimate, np.greater(n_samples, 1))


@dataclass(frozen=True)
class Forest:
    """An isolation forest stored as a table of nodes.

    Node 1 is a tree's root and node i has the children 2i (value <= threshold) and 2i + 1. Leaves
    have a null feature and threshold. Each tree was fitted on `sample_size` clients.
    """

    nodes: pa.Table
    sample_size: int

    def __post_init__(self) -> None:
        if not 0 < self.nodes.num_rows <= MAX_FOREST_NODES:
            raise ValueError(
                f"a forest needs 1 to {MAX_FOREST_NODES} nodes, got {self.nodes.num_rows}"
            )

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the nodes as flat arrays, ordered by tree and level, for vectorised traversal.

        A node's children are at `left` and `left + 1`. A leaf points to itself, and its `value` is
        the path length of the points that reach it.
        """
        nodes = self.nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        node_id = nodes["node_id"].to_numpy().astype(np.int64)
        node_key = (nodes["tree_id"].to_numpy().astype(np.int64) << 32) + node_id
        is_leaf = nodes["feature_position"].is_null().to_numpy()
        depth = nodes["depth"].to_numpy()
        n_samples = nodes["n_samples"].to_numpy()
        return {
            "roots": np.flatnonzero(node_id == 1),
            "left": np.searchsorted(
                node_key, np.where(is_leaf, node_key, node_key + node_id)
            ),
            "is_leaf": is_leaf,
            "depth": depth,
            "feature": nodes["feature_position"]
            .fill_null(0)
            .to_numpy()
            .astype(np.intp),
            "threshold": nodes["threshold"].fill_null(np.inf).to_numpy(),
            "n_samples": n_samples,
            "value": depth + average_path_length(n_samples),
        }


@dataclass(frozen=True)
class AnomalyModel:
    """All fitted components required for scoring."""

    name: str
    centroids: tuple[Centroid, ...]
    scaler: tuple[FeatureScale, ...]
    forest: Forest
