"""Tests for isolation forest training, scoring and Shapley values."""

import math

import numpy as np
import pyarrow as pa
import pytest

from spendrisk.config import Settings
from spendrisk.model import NODE_COLUMNS, Forest, average_path_length
from spendrisk.operators.forest import (
    ForestSpec,
    fit_forests,
    grow_trees,
    with_anomaly_scores,
)
from spendrisk.operators.shapley import with_shapley_values
from spendrisk.plans import training
from spendrisk.sources.models import read_forest
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_client,
    expected_rows,
    create_points_df,
    rank_correlation,
)


def fit_test_forest(spark, points: np.ndarray, **overrides) -> Forest:
    spec = ForestSpec(len(points), Settings(**overrides))
    return fit_forests(create_points_df(spark, points), [spec])[0]


def explain(spark, points: np.ndarray, forest: Forest):
    scored_df = with_anomaly_scores(create_points_df(spark, points), forest)
    return index_by_client(with_shapley_values(scored_df, forest, most_rows=1))


def test_average_path_length():
    actual = average_path_length(np.array([1, 2, 3, 256]))
    assert actual == pytest.approx([0, 1, 1.207392, 10.244771], abs=1e-6)


def test_single_tree_with_repeated_split_feature(spark):
    nodes = [
        (0, 1, 0, 0, 0.5, 8),
        (0, 2, 1, 1, 0.0, 7),
        (0, 3, 1, None, None, 1),
        (0, 4, 2, None, None, 2),
        (0, 5, 2, 0, -1.0, 5),
        (0, 10, 3, None, None, 1),
        (0, 11, 3, None, None, 4),
    ]
    forest = Forest(
        pa.Table.from_pylist([dict(zip(NODE_COLUMNS, node)) for node in nodes]), 8
    )
    actual = explain(spark, np.array([[1.0, 1], [0.5, 0], [0, 1]]), forest)
    assert actual.path_length.tolist() == pytest.approx([1, 3, 4.851656], abs=1e-6)
    assert actual.raw_score.tolist() == pytest.approx(
        [-0.310355, -0.032139, 0.139485], abs=1e-6
    )
    assert actual.base_value.tolist() == pytest.approx([3.675828] * 3, abs=1e-6)
    expected_shap = [[-2.860994, 0.185166], [0.448392, -1.124220], [0.726140, 0.449688]]
    np.testing.assert_allclose(np.stack(actual.shap_values), expected_shap, atol=1e-6)


@pytest.mark.parametrize(
    ("n_points", "sample_size"), [(2, 2), (60, 256), (700, 256), (2500, 2048)]
)
def test_shapley_values_match_brute_force(spark, n_points, sample_size):
    rng = np.random.default_rng(n_points)
    points = np.column_stack(
        [
            rng.normal(size=(n_points, 3)),
            rng.integers(0, 2, n_points),
            np.ones(n_points),
        ]
    )
    forest = fit_test_forest(spark, points, n_trees=4, sample_size=sample_size)
    trees = brute_force.group_nodes_by_tree(forest.nodes.to_pylist())
    actual = explain(spark, points, forest)
    shap_values = np.stack(actual.shap_values)

    expected_shap = [brute_force.shapley_values(trees, point) for point in points[:20]]
    np.testing.assert_allclose(shap_values[:20], expected_shap, atol=1e-12)
    expected_lengths = [brute_force.path_length(trees, point) for point in points]
    np.testing.assert_allclose(actual.path_length, expected_lengths, atol=1e-12)
    np.testing.assert_allclose(
        actual.base_value + shap_values.sum(axis=1), expected_lengths, atol=1e-12
    )
    assert not shap_values[:, 4].any()


def test_identical_clients_produce_single_leaf_trees(spark):
    points = np.ones((5, 3))
    forest = fit_test_forest(spark, points, n_trees=3)
    actual = explain(spark, points, forest)
    assert forest.nodes.num_rows == 3
    assert actual.raw_score.tolist() == pytest.approx([0] * 5)
    assert not np.stack(actual.shap_values).any()


def test_injected_outliers_score_lowest(spark):
    points = np.random.default_rng(0).normal(size=(2000, 6))
    points[:5] += 8
    actual = index_by_client(
        with_anomaly_scores(
            create_points_df(spark, points), fit_test_forest(spark, points)
        )
    )
    assert set(actual.raw_score.nsmallest(5).index) == set(range(5))
    assert (
        rank_correlation(actual.raw_score, brute_force.mean_path_lengths(points)) > 0.9
    )


def test_tree_samples_are_independent_and_uniform_regardless_of_partitioning(spark):
    n, sample_size, n_trees = 20_000, 256, 100
    points_df = create_points_df(spark, np.arange(n, dtype=float)[:, None])
    nodes = grow_trees(points_df, [ForestSpec(n)]).toArrow()
    assert_same_rows(
        grow_trees(points_df.repartition(5), [ForestSpec(n)]).toArrow(), nodes
    )

    sampled_ids = np.concatenate(
        [ids for ids in nodes["client_ids"].to_pylist() if ids]
    )
    assert len(sampled_ids) == sample_size * n_trees
    assert np.bincount(sampled_ids * 10 // n) == pytest.approx(
        [len(sampled_ids) / 10] * 10, rel=0.08
    )
    assert len(set(sampled_ids)) == pytest.approx(
        n * (1 - (1 - sample_size / n) ** n_trees), rel=0.02
    )


def test_saved_forest_nodes_satisfy_tree_invariants(spark, medium_dir, output):
    nodes = (
        training.fit_isolation_forest(spark, medium_dir, output).toArrow().to_pylist()
    )
    scaled = index_by_client(training.scale_features(spark, medium_dir))
    assert list(scaled.index) == list(
        index_by_client(expected_rows("prepare_users", medium_dir)).index
    )
    features_by_client = dict(zip(scaled.index, scaled.to_numpy()))

    def validate_subtree(tree: dict, node_id: int) -> list[int]:
        node = tree.pop(node_id)
        feature_index = node["feature_position"]
        depth = int(math.log2(node_id))
        if feature_index is None:
            client_ids = node["client_ids"]
            assert client_ids == sorted(client_ids) and node["threshold"] is None
            assert (
                depth == 8
                or np.ptp([features_by_client[c] for c in client_ids], axis=0).max()
                <= 1e-9
            )
        else:
            left_ids = validate_subtree(tree, 2 * node_id)
            right_ids = validate_subtree(tree, 2 * node_id + 1)
            assert (
                max(features_by_client[c][feature_index] for c in left_ids)
                <= node["threshold"]
            )
            assert (
                min(features_by_client[c][feature_index] for c in right_ids)
                > node["threshold"]
            )
            assert depth < 8 and node["client_ids"] is None
            client_ids = left_ids + right_ids
        assert (node["depth"], node["n_samples"]) == (depth, len(client_ids))
        return client_ids

    trees = brute_force.group_nodes_by_tree(nodes)
    assert [len(set(validate_subtree(tree, 1))) for tree in trees] == [256] * 100
    assert not any(trees)
    saved_forest = read_forest(spark, f"{output}/forest")
    assert (saved_forest.sample_size, saved_forest.nodes.num_rows) == (256, len(nodes))


def test_invalid_forest_specs_are_rejected():
    with pytest.raises(ValueError, match="at least two clients"):
        ForestSpec(1)
    with pytest.raises(ValueError, match="nodes"):
        ForestSpec(10**9, Settings(n_trees=10**5))
