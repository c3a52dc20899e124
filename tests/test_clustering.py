"""Tests for geographic clustering and behavioural personas."""

import numpy as np
import pandas as pd
import pytest

from spendrisk.operators import kmeans, personas
from spendrisk.operators.kmeans import fit_kmeans
from spendrisk.operators.mixture import fit_mixture
from spendrisk.plans import personas as persona_reports
from spendrisk.plans import training
from spendrisk.sources.models import read_centroids, read_forest
from spendrisk.sources.versions import read_published
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_client,
    expected_rows,
    create_points_df,
    rank_correlation,
)


@pytest.fixture(scope="module")
def scaled(medium_dir) -> pd.DataFrame:
    return index_by_client(expected_rows("scale_features", medium_dir))


def test_kmeans_returns_distinct_points_when_fewer_than_k(spark):
    points = np.array([[1.0, 2], [0, 0], [1, 2], [-0.0, 0]])
    assert fit_kmeans(create_points_df(spark, points), 2, 10).tolist() == [
        [0, 0],
        [1, 2],
    ]


def test_kmeans_seeding_covers_heavily_duplicated_point_and_outlier(spark):
    rng = np.random.default_rng(0)
    blobs = np.repeat(rng.uniform(20, 50, (4, 2)), 2500, axis=0) + rng.normal(
        size=(10_000, 2)
    )
    points = np.vstack([blobs, np.zeros((5000, 2)), [[9000, 9000]]])
    centroids = fit_kmeans(create_points_df(spark, points), 2, 6)

    distances = brute_force.squared_distances(points, centroids)
    means = pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.1
    assert distances.min(axis=1).sum() <= 1.05 * brute_force.best_inertia(points, 6)


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_seed_restarts", lambda *_: np.array([[[0.0], [-500.0]]])
    )
    points = np.array([[0.0], [1], [2], [50], [52]])
    centroids = fit_kmeans(create_points_df(spark, points), 1, 2, restarts=1)
    assert sorted(centroids.ravel()) == pytest.approx([1, 51])


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_geo_clusters_converge_with_low_inertia(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        training.fit_geo_clusters(spark, data_dir, output)
        .toPandas()
        .sort_values("cluster_id")
    )
    users = index_by_client(expected_rows("prepare_users", data_dir))
    coords = users[["latitude", "longitude"]].dropna()
    centroids = actual[["latitude", "longitude"]].to_numpy()
    distances = brute_force.squared_distances(coords.to_numpy(), centroids)
    labels = distances.argmin(axis=1)

    assert actual.cluster_id.tolist() == list(range(10))
    assert centroids.tolist() == sorted(centroids.tolist())
    assert actual.n_clients.tolist() == np.bincount(labels).tolist()
    inertias = np.bincount(labels, distances.min(axis=1))
    np.testing.assert_allclose(actual.inertia, inertias, atol=1e-9)
    assert (
        np.linalg.norm(coords.groupby(labels).mean() - centroids, axis=1).max() <= 0.1
    )
    assert actual.inertia.sum() <= 1.1 * brute_force.best_inertia(coords.to_numpy(), 10)
    saved = read_centroids(spark, f"{output}/centroids")
    assert [
        [centroid.latitude, centroid.longitude] for centroid in saved
    ] == centroids.tolist()


def test_personas_are_numbered_by_size_and_have_low_inertia(
    spark, medium_dir, scaled, output
):
    actual = index_by_client(persona_reports.personas_kmeans(spark, medium_dir, output))
    saved = (
        read_published(spark, f"{output}/personas").toPandas().sort_values("persona")
    )
    points = scaled.drop(columns="geo_cluster").clip(-4, 4).to_numpy()
    distances = brute_force.squared_distances(points, np.stack(saved.centre))

    assert actual.persona.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(actual.distance**2, distances.min(axis=1), atol=1e-9)
    assert saved.n_clients.tolist() == np.bincount(actual.persona).tolist()
    assert len(saved) == 5 and saved.n_clients.is_monotonic_decreasing
    cluster_means = (
        pd.DataFrame(points).groupby(actual.persona.to_numpy()).transform("mean")
    )
    inertia = (actual.distance**2).sum()
    assert inertia <= 1.01 * np.square(points - cluster_means.to_numpy()).sum()
    assert inertia <= 1.05 * brute_force.best_inertia(points, 5)


def test_clients_are_scored_by_their_persona_forest(spark, medium_dir, scaled, output):
    actual = index_by_client(
        persona_reports.persona_anomaly_scores(spark, medium_dir, output)
    )
    assert list(actual.index) == list(scaled.index)
    for persona, members in actual.groupby("persona"):
        points = scaled.loc[members.index].to_numpy()
        forest = read_forest(spark, f"{output}/persona_forests/persona={persona}")
        trees = brute_force.group_nodes_by_tree(forest.nodes.to_pylist())
        path_lengths = np.array(
            [brute_force.path_length(trees, point) for point in points]
        )
        avg_path_length = brute_force.average_path_length(min(256, len(members)))

        assert (members.persona_size == len(members)).all()
        np.testing.assert_allclose(members.path_length, path_lengths)
        np.testing.assert_allclose(
            members.raw_score, 0.5 - 2 ** (-path_lengths / avg_path_length), atol=1e-12
        )
        if len(members) >= 200:
            assert (
                rank_correlation(path_lengths, brute_force.mean_path_lengths(points))
                >= 0.85
            )


def test_single_member_persona_has_no_score(spark):
    points_df = create_points_df(spark, np.array([[0.0], [1], [2], [90]])).selectExpr(
        "*", "point traits"
    )
    fitted_personas = personas.fit_personas(points_df, 1, k=2)
    members_df = personas.with_persona(points_df, fitted_personas)
    forests = personas.fit_persona_forests(members_df, fitted_personas)
    scores = index_by_client(personas.with_persona_scores(members_df, forests))
    assert scores.persona.tolist() == [0, 0, 0, 1]
    assert scores.raw_score.isna().tolist() == [False, False, False, True]


def test_gaussian_mixture_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    covariance = [[1, 0.8], [0.8, 1]]
    component_samples = [
        rng.normal(5, 0.5, (2000, 2)),
        rng.multivariate_normal([0, 0], covariance, 6000),
    ]
    points = np.vstack(component_samples)
    model = fit_mixture(create_points_df(spark, points), len(points), 2)
    np.testing.assert_allclose(model.weights, [0.75, 0.25], atol=0.005)
    np.testing.assert_allclose(model.means, [[0, 0], [5, 5]], atol=0.05)
    np.testing.assert_allclose(
        model.covariances, [covariance, np.eye(2) / 4], atol=0.05
    )


def test_persona_memberships_are_stable_after_em_step(
    spark, medium_dir, scaled, output
):
    actual = index_by_client(
        persona_reports.personas_gaussian_mixture(spark, medium_dir, output)
    )
    points = scaled[list(personas.MIXTURE_FEATURES)].clip(-4, 4).to_numpy()
    memberships = np.stack(actual.memberships)
    refitted_densities = brute_force.mixture_densities(points, memberships)
    single_gaussian_densities = brute_force.mixture_densities(
        points, np.ones((len(points), 1))
    )

    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    assert actual.persona.tolist() == memberships.argmax(axis=1).tolist()
    assert (np.diff(memberships.sum(axis=0)) <= 0).all()
    assert (refitted_densities.argmax(axis=1) == actual.persona).mean() >= 0.97
    assert (
        np.log(refitted_densities.sum(axis=1)).sum()
        > np.log(single_gaussian_densities).sum()
    )
    saved = (
        read_published(spark, f"{output}/persona_mixture")
        .toPandas()
        .sort_values("persona")
    )
    np.testing.assert_allclose(saved.weight, memberships.mean(axis=0), atol=0.01)


@pytest.mark.parametrize(
    "report",
    [
        training.fit_geo_clusters,
        persona_reports.persona_anomaly_scores,
        persona_reports.personas_gaussian_mixture,
    ],
)
def test_clustering_is_independent_of_row_order(
    spark, odd_dir, reversed_odd_dir, report
):
    assert_same_rows(
        report(spark, odd_dir).toArrow(), report(spark, reversed_odd_dir).toArrow()
    )
