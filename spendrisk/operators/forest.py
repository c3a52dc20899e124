"""Isolation forests (Liu, Ting and Zhou, ICDM 2008).

Random splits isolate outliers sooner than typical clients, so a short mean path length indicates
an anomaly. Spark draws each tree's sample from all clients and shuffles it to the task that grows
the tree. Scoring broadcasts the forest and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_SETTINGS, Settings
from spendrisk.functions.sql_text import array, double, string, uniform
from spendrisk.model import MAX_FOREST_NODES, NODE_COLUMNS, Forest, average_path_length
from spendrisk.operators.cohorts import DEFAULT_COHORT
from spendrisk.operators.vectors import create_rng, to_matrix

# A feature is a split candidate only if its range at the node exceeds this.
_MIN_FEATURE_RANGE = 1e-9
_TREES_PER_TASK = 25

_TREE_OUTPUT_DDL = (
    "forest int, tree_id int, node_id int, depth int, feature_position int, threshold double, "
    "n_samples int, client_ids array<bigint>"
)
_TREE_OUTPUT_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int32())
        for name in ("forest", "tree_id", "node_id", "depth", "feature_position")
    ]
    + [
        ("threshold", pa.float64()),
        ("n_samples", pa.int32()),
        ("client_ids", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class ForestSpec:
    """Training configuration for a forest fitted on the `n_clients` of one cohort.

    `positions` lists the feature indices to split on; None allows all features.
    """

    n_clients: int
    settings: Settings = DEFAULT_SETTINGS
    cohort: str = DEFAULT_COHORT
    positions: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if self.n_clients < 2:
            raise ValueError(
                f"a forest needs at least two clients, got {self.n_clients}"
            )
        if 2 * self.sample_size * self.settings.n_trees > MAX_FOREST_NODES:
            raise ValueError(
                f"these settings could give more than {MAX_FOREST_NODES} nodes"
            )

    @property
    def sample_size(self) -> int:
        return min(self.settings.sample_size, self.n_clients)

    @property
    def candidate_rate(self) -> float:
        """Sampling rate at which a tree draws too few clients with probability below 1e-20."""
        return min(
            1.0,
            (self.sample_size + 10 * math.sqrt(self.sample_size) + 50) / self.n_clients,
        )


def grow_trees(points: DataFrame, specs: Sequence[ForestSpec]) -> DataFrame:
    """Grow the forests in one pass over `(cohort, client_id, point)` and return one row per node.

    `forest` is the index into `specs`, and leaf nodes list their clients in `client_ids`.
    """
    forest_params = [
        (spec.settings.seed, spec.sample_size, spec.positions) for spec in specs
    ]

    def fit_tree(candidates: pa.Table) -> pa.Table:
        forest_index = candidates["forest"][0].as_py()
        tree_id = candidates["tree_id"][0].as_py()
        seed, sample_size, feature_indices = forest_params[forest_index]
        if candidates.num_rows < sample_size:
            raise ValueError(
                f"tree {tree_id} drew {candidates.num_rows} of {sample_size} clients"
            )
        sample = candidates.sort_by("draw").slice(0, sample_size).sort_by("client_id")
        ids = sample["client_id"].to_numpy()
        values = to_matrix(sample["point"])
        nodes = _grow_tree(ids, values, feature_indices, create_rng(seed, tree_id))
        columns = zip(*((forest_index, tree_id, *node) for node in nodes))
        return pa.table(
            [list(column) for column in columns], schema=_TREE_OUTPUT_ARROW_SCHEMA
        )

    n_partitions = math.ceil(
        sum(spec.settings.n_trees for spec in specs) / _TREES_PER_TASK
    )
    n_partitions = min(
        n_partitions, points.sparkSession.sparkContext.defaultParallelism
    )
    candidates_df = _sample_candidates(points, specs).repartition(
        n_partitions, "forest", "tree_id"
    )
    return candidates_df.groupBy("forest", "tree_id").applyInArrow(
        fit_tree, _TREE_OUTPUT_DDL
    )


def fit_forests(points: DataFrame, specs: Sequence[ForestSpec]) -> list[Forest]:
    """Fit the forests and collect them to the driver for scoring."""
    if not specs:
        return []
    nodes = grow_trees(points, specs).drop("client_ids").toArrow()
    return [
        Forest(
            nodes.filter(pc.field("forest") == i).select(NODE_COLUMNS), spec.sample_size
        )
        for i, spec in enumerate(specs)
    ]


def path_length(
    spark: SparkSession, forest: Forest, point_col: str = "point"
) -> Column:
    """Return a scaled point's mean path length across the trees, or null for a null point."""
    broadcast_forest = spark.sparkContext.broadcast(forest.arrays())

    @F.arrow_udf("double")
    def mean_path_length(points: pa.Array) -> pa.Array:
        null_mask = points.is_null().to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(points))
        if not null_mask.all():
            lengths[~null_mask] = _traverse_trees(
                broadcast_forest.value, to_matrix(points.drop_null())
            )
        return pa.array(lengths, mask=null_mask)

    return mean_path_length(F.expr(point_col))


def anomaly_score(length_col: str, forest: Forest) -> Column:
    """Convert a mean path length to a score in (0, 1); above 0.5 means an unusually short path."""
    return F.expr(
        f"pow(2, -{length_col} / {double(average_path_length(forest.sample_size))})"
    )


def raw_score(length_col: str, forest: Forest) -> Column:
    """Return 0.5 minus the anomaly score, so that anomalies are negative."""
    return 0.5 - anomaly_score(length_col, forest)


def with_anomaly_scores(points: DataFrame, forest: Forest) -> DataFrame:
    """Add `path_length`, `anomaly_score` and `raw_score` to rows with a scaled `point`."""
    score_cols = {
        "anomaly_score": anomaly_score("path_length", forest),
        "raw_score": raw_score("path_length", forest),
    }
    length_col = path_length(points.sparkSession, forest)
    return points.withColumn("path_length", length_col).withColumns(score_cols)


def _sample_candidates(points: DataFrame, specs: Sequence[ForestSpec]) -> DataFrame:
    """Bernoulli-sample clients independently for each tree, with slight oversampling.

    The first tree to sample a client is drawn directly from the geometric distribution. In a large
    cohort this filters out nearly every client with a single hash instead of one per tree.
    """
    specs_sql = array(f"""named_struct('forest', {i}, 'grown_on', {string(spec.cohort)},
            'seed', {spec.settings.seed}L, 'n_trees', {spec.settings.n_trees},
            'rate', {double(spec.candidate_rate)})""" for i, spec in enumerate(specs))
    n_skipped_trees = (
        f"floor(log1p(-{uniform('seed', string('first'), 'client_id')}) / log1p(-rate))"
    )
    sampled_by_later_tree = (
        f"{uniform('seed', string('later'), 'tree_id', 'client_id')} < rate"
    )
    random_sort_key = "xxhash64(seed, 'draw', tree_id, client_id) AS draw"
    return (
        points.selectExpr("cohort", "client_id", "point", f"inline({specs_sql})")
        .selectExpr("*", f"if(rate < 1, {n_skipped_trees}, 0) AS first_tree")
        .filter("cohort = grown_on AND first_tree < n_trees")
        .selectExpr(
            "*", "explode_outer(sequence(int(first_tree), n_trees - 1)) AS tree_id"
        )
        .filter(f"tree_id = first_tree OR {sampled_by_later_tree}")
        .selectExpr("forest", "tree_id", "client_id", "point", random_sort_key)
    )


def _grow_tree(
    client_ids: np.ndarray,
    points: np.ndarray,
    feature_indices: Sequence[int] | None,
    rng: np.random.Generator,
) -> list[tuple]:
    """Split a sample at random until its clients are isolated or the maximum depth is reached."""
    max_depth = (len(points) - 1).bit_length()
    allowed_features = (
        np.arange(points.shape[1])
        if feature_indices is None
        else np.asarray(feature_indices)
    )
    nodes = []
    pending = [(1, client_ids, points[:, allowed_features])]
    while pending:
        node_id, ids, values = pending.pop()
        depth = node_id.bit_length() - 1
        splittable_features = ()
        if depth < max_depth and len(ids) > 1:
            mins = values.min(axis=0)
            maxs = values.max(axis=0)
            splittable_features = np.flatnonzero(maxs - mins > _MIN_FEATURE_RANGE)
        if not len(splittable_features):
            nodes.append((node_id, depth, None, None, len(ids), ids.tolist()))
            continue
        split_feature = splittable_features[
            int(rng.random() * len(splittable_features))
        ]
        split_value = mins[split_feature] + rng.random() * (
            maxs[split_feature] - mins[split_feature]
        )
        threshold = min(
            float(split_value), math.nextafter(maxs[split_feature], -math.inf)
        )
        nodes.append(
            (
                node_id,
                depth,
                int(allowed_features[split_feature]),
                threshold,
                len(ids),
                None,
            )
        )
        left_mask = values[:, split_feature] <= threshold
        pending.append((2 * node_id, ids[left_mask], values[left_mask]))
        pending.append((2 * node_id + 1, ids[~left_mask], values[~left_mask]))
    return nodes


def _traverse_trees(nodes: dict[str, np.ndarray], points: np.ndarray) -> np.ndarray:
    """Return each point's mean path length, traversing each tree level by level for the batch."""
    left = nodes["left"]
    feature = nodes["feature"]
    threshold = nodes["threshold"]
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    max_depth = nodes["depth"].max()
    total_length = np.zeros(len(points))
    for root in nodes["roots"]:
        node_idx = root
        for _ in range(max_depth):
            node_idx = left[node_idx] + (
                flat_values[row_offsets + feature[node_idx]] > threshold[node_idx]
            )
        total_length += nodes["value"][node_idx]
    return total_length / len(nodes["roots"])
