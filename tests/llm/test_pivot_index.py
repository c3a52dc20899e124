"""Tests for near-duplicate vector detection against a brute-force reference."""

import numpy as np
import pytest

from spendrisk.llm import queries
from spendrisk.llm.pivot_index import (
    PivotIndex,
    measure_recall,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import find_connected_components, sort_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:2000], 0.9501),
            rotate_vectors(rng, base[2000:], 0.9499),
        ]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df)
    actual = result_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    expected = brute_force_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
    assert (
        measure_recall(vectors_df, result_df)
        == actual[::20].sum() / expected[::20].sum()
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_group_link_counts_are_exact_across_chunks(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(300, 32)))
    near_duplicates = rotate_vectors(rng, np.repeat(base[:1], 200, axis=0), 0.998)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                near_duplicates,
                near_duplicates[:5],
                *[base[1:2]] * 50,
                3 * base[2:3],
            ]
        )
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = find_near_duplicate_vectors(
        vectors_df, index=PivotIndex(chunk_rows=40)
    ).collect()
    adjacency = brute_force_adjacency_matrix(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert sorted(actual) == [
        (i, adjacency[i].sum(), root_id, i == root_id)
        for i, root_id in components.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid + invalid),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(None, [1.0, 2.0]), (23, [-1.0]), (23, [-1.0])]
    expected = [(i, 0, i, True) for i in [*range(12), 22, None]]
    expected += [(20, 1, 20, True), (21, 1, 20, False), *[(23, 1, 23, True)] * 2]
    actual = find_near_duplicate_vectors(table(spark, rows, SCHEMA)).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows_and_undefined_recall(spark):
    vectors_df = table(spark, [], SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df)
    assert result_df.collect() == [] and measure_recall(vectors_df, result_df) is None


def test_embedding_dedup_report_matches_brute_force(spark, small_dir):
    embeddings = queries.read_corpus(spark, small_dir, "embeddings").toPandas()
    expected = brute_force_adjacency_matrix(
        np.stack(embeddings.embedding).astype(float)
    ).sum(axis=1)
    actual = (
        queries.embedding_dedup(spark, small_dir).select("vec_id", "n_links").collect()
    )
    assert dict(actual) == dict(zip(embeddings.vec_id, expected))
