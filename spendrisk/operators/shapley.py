"""Compute exact Shapley values of a forest's mean path length.

The value function follows path-dependent TreeSHAP (Lundberg et al., Nature Machine Intelligence
2020): at a split on a feature outside the coalition, both children are weighted by their fraction
of the samples. For a leaf with value v, let z[j] be the product of those fractions over the path's
splits on feature j, and let o[j] be 1 if the client follows the path at all of them. By Owen's
multilinear extension (Management Science 1972), the leaf's contribution to feature i is

    v (o[i] - z[i]) * integral over t in [0, 1] of the product over j != i of z[j] (1 - t) + o[j] t.

The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points. It
depends on the client only through the splits at which they diverge from the path. A leaf at depth 8
therefore has 256 possible results, which each task precomputes once and looks up per client.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.sql_text import double
from spendrisk.model import Forest
from spendrisk.operators.vectors import to_list_array, to_matrix

_MIN_ROWS_PER_TASK = 500
_MAX_ROWS_PER_TASK = 500_000
_ROWS_PER_LOOKUP = 1280
_CASES_PER_STEP = 16_384
# Cap lookup tables at 256 MB per task. Trees too deep to fit fall back to per-client computation.
_MAX_TABLE_CELLS = 2**25


def base_value(forest: Forest) -> float:
    """Return the SHAP base value: the expected path length when no features are known."""
    nodes = forest.arrays()
    weighted_leaf_values = nodes["value"] * nodes["n_samples"] * nodes["is_leaf"]
    tree_sums = np.add.reduceat(weighted_leaf_values, nodes["roots"])
    return float(np.mean(tree_sums / nodes["n_samples"][nodes["roots"]]))


def with_shapley_values(
    points_df: DataFrame, forest: Forest, most_rows: int
) -> DataFrame:
    """Add `shap_values` (in model order) and `base_value`, which sum to the path length.

    A positive value makes a client less anomalous. Computing the values costs far more than reading
    the input, so rows are first repartitioned across the available cores. `most_rows` is an upper
    bound on the row count and determines the number of partitions.
    """
    sc = points_df.sparkSession.sparkContext
    broadcast_nodes = sc.broadcast(forest.arrays())

    @F.arrow_udf("array<double>")
    def shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = None
        for batch in filter(len, batches):
            feature_matrix = np.ascontiguousarray(to_matrix(batch).T)
            trees = trees or _build_trees(broadcast_nodes.value, len(feature_matrix))
            totals = np.zeros(feature_matrix.T.shape)
            for tree in trees:
                tree.add_values(totals, feature_matrix)
            yield to_list_array(totals / len(trees))

    n_partitions = min(sc.defaultParallelism, math.ceil(most_rows / _MIN_ROWS_PER_TASK))
    n_partitions = max(n_partitions, math.ceil(most_rows / _MAX_ROWS_PER_TASK))
    partitioned_df = (
        points_df.repartition(n_partitions, "client_id")
        if n_partitions > 1
        else points_df
    )
    columns = {
        "shap_values": shapley_values("point"),
        "base_value": F.expr(double(base_value(forest))),
    }
    return partitioned_df.withColumns(columns)


def _build_trees(nodes: dict[str, np.ndarray], n_features: int) -> list["_Tree"]:
    bounds = [*nodes["roots"], len(nodes["left"])]
    trees = []
    for start, stop in pairwise(bounds):
        tree_nodes = {
            name: values[start:stop]
            for name, values in nodes.items()
            if name != "roots"
        }
        tree_nodes["left"] = tree_nodes["left"] - start
        trees.append(
            _Tree(tree_nodes, n_features, _MAX_TABLE_CELLS // len(nodes["roots"]))
        )
    return trees


class _Tree:
    """The root-to-leaf paths of one tree. In each bitmask, bit d encodes the split at depth d."""

    def __init__(
        self, nodes: dict[str, np.ndarray], n_features: int, max_table_cells: int
    ):
        left = nodes["left"]
        is_leaf = nodes["is_leaf"]
        n_samples = nodes["n_samples"]
        n_nodes = len(left)
        self.levels = int(nodes["depth"].max())
        parents_by_depth = [
            np.flatnonzero((nodes["depth"] == d) & ~is_leaf) for d in range(self.levels)
        ]

        # For the path to each node, track the bit of every split, a bitmask of right branches
        # taken, a bitmask of the splits on each feature, and z (see the module docstring).
        split_bits = np.zeros((n_nodes, n_nodes), np.float32)
        branch_masks = np.zeros(n_nodes, np.int32)
        feature_masks = np.zeros((n_nodes, n_features), np.int32)
        fractions = np.ones((n_nodes, n_features))
        for depth, level in enumerate(parents_by_depth):
            parent = np.repeat(level, 2)
            side = np.arange(2 * len(level)) % 2
            child = left[parent] + side
            feature = nodes["feature"][parent]
            for path_state in (split_bits, branch_masks, feature_masks, fractions):
                path_state[child] = path_state[parent]
            split_bits[child, parent] = 1 << depth
            branch_masks[child] += side << depth
            feature_masks[child, feature] += 1 << depth
            fractions[child, feature] *= n_samples[child] / n_samples[parent]

        # Map each leaf to a host: a leaf at least as deep whose path contains all of its splits.
        # Leaves with the same host share a lookup table.
        deepest = np.arange(n_nodes)
        host = np.arange(n_nodes)
        for level in reversed(parents_by_depth):
            deepest[level] = deepest[left[level] + is_leaf[left[level]]]
            host[left[level]] = host[left[level] + 1] = deepest[level]
        hosts = np.unique(host[is_leaf])

        self.features = nodes["feature"][~is_leaf]
        self.thresholds = nodes["threshold"][~is_leaf]
        self.values = nodes["value"][is_leaf]
        self.turns = branch_masks[is_leaf]
        self.masks = feature_masks[is_leaf]
        self.shares = fractions[is_leaf]
        self.leaf_bits = split_bits[is_leaf][:, ~is_leaf]
        self.host_bits = split_bits[hosts][:, ~is_leaf]
        self.hosted = hosts[:, None] == host[is_leaf]
        self.fits_table = len(hosts) * 2**self.levels * n_features <= max_table_cells

    def add_values(self, totals: np.ndarray, feature_matrix: np.ndarray) -> None:
        """Add this tree's Shapley values to `totals`. `feature_matrix` has one column per point."""
        use_lookup = self.fits_table and len(totals) > 2**self.levels
        chunk_size = (
            _ROWS_PER_LOOKUP
            if use_lookup
            else max(1, _CASES_PER_STEP // len(self.values))
        )
        for start in range(0, len(totals), chunk_size):
            chunk = totals[start : start + chunk_size]
            goes_right = (
                feature_matrix[self.features, start : start + chunk_size]
                > self.thresholds[:, None]
            )
            if use_lookup:
                for table, branch_masks in zip(
                    self.tables, (self.host_bits @ goes_right).astype(np.intp)
                ):
                    chunk += table.take(branch_masks, axis=0)
            else:
                chunk += (
                    self._credits((self.leaf_bits @ goes_right).astype(np.int32))
                    .sum(axis=0)
                    .T
                )

    @cached_property
    def tables(self) -> np.ndarray:
        """Lookup tables of summed leaf contributions, indexed by (host, branch mask, feature)."""
        contributions = self._credits(np.arange(2**self.levels, dtype=np.int32))
        return np.tensordot(self.hosted, contributions, 1).transpose(0, 2, 1).copy()

    def _credits(self, branch_masks: np.ndarray) -> np.ndarray:
        """Compute leaf contributions for the given masks, indexed by (leaf, feature, mask)."""
        t, weights = np.polynomial.legendre.leggauss(max(1, (self.levels + 1) // 2))
        t, weights = (t + 1) / 2, weights / 2
        fractions = self.shares[:, :, None]
        factor_off = fractions * (1 - t)
        factor_on = fractions * (1 - t) + t

        mismatches = branch_masks ^ self.turns[:, None]
        follows_path = (mismatches[:, None, :] & self.masks[:, :, None]) == 0
        products = np.exp(
            np.log(factor_on / factor_off).transpose(0, 2, 1) @ follows_path
        )
        products *= (self.values[:, None] * weights * factor_off.prod(axis=1))[
            :, :, None
        ]
        contribution_on = ((1 - fractions) / factor_on) @ products
        contribution_off = (-1 / (1 - t)) @ products
        return np.where(follows_path, contribution_on, contribution_off[:, None, :])
