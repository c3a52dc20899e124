"""Tests comparing the Jaccard similarity join and connected components with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from spendrisk.llm import jaccard_join, queries
from spendrisk.llm.components import connected_components
from spendrisk.llm.shingles import SimilarityConfig
from spendrisk.llm.workspace import TempWorkspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    random_words,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(text, lower=True)
    offsets = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + shingle_size]) for i in offsets)


def brute_force_similar_pairs(
    rows: list[tuple], similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    shingle_sets = [
        (doc_id, build_shingles(text, similarity.words)) for doc_id, text in rows
    ]
    threshold = Fraction(str(similarity.threshold))
    return {
        (max(i, j), min(i, j))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and None not in (i, j) and len(a & b) >= threshold * len(a | b)
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate near-duplicates around the threshold, chained edits, tiny sets and a shared passage."""
    rng, texts = random.Random(5), []
    for length in (9, 24, 70, 300):
        base_words = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, rng.randrange(2 + length // 40))
            for _ in range(25)
        ]
        texts += [base_words[:-n_removed] for n_removed in range(1, 6)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    shared_passage = random_words(rng, 40)
    texts += [shared_passage + random_words(rng, rng.randrange(12)) for _ in range(40)]
    texts += [random_words(rng, rng.randrange(1, 12), 3) for _ in range(60)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école İ ß 😀",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(4, 0.85), 0),
        (SimilarityConfig(), 20),
        (SimilarityConfig(1, 0.5), 1000),
    ],
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, rows, similarity, boundary
):
    result = jaccard_join.find_similar_pairs(
        create_documents_df(spark, rows), similarity, boundary, 3000
    )
    shingle_sets = {
        doc_id: build_shingles(text, similarity.words) for doc_id, text in rows
    }
    canonical_ids = {}
    duplicates = {
        i: canonical_ids[shingles]
        for i, shingles in shingle_sets.items()
        if shingles and canonical_ids.setdefault(shingles, i) != i
    }
    assert dict(result.members.collect()) == duplicates
    distinct_rows = [row for row in rows if row[0] not in duplicates]
    assert sort_rows(result.links.collect()) == sort_rows(
        brute_force_similar_pairs(distinct_rows, similarity)
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_connected_components_of_similar_pairs(spark, rows):
    long_doc_words = random_words(random.Random(2), 200_000)
    rows = [
        *rows,
        rows[9],
        (None, rows[9][1]),
        (7, rows[40][1]),
        (900, " ".join(long_doc_words)),
    ]
    rows.append((901, " ".join(long_doc_words[20_000:])))
    actual = jaccard_join.cluster_near_duplicates(
        create_documents_df(spark, rows), block_shingles=3000
    )
    cluster_ids = find_connected_components(
        {row[0] for row in rows} - {None},
        brute_force_similar_pairs(rows, SimilarityConfig()),
    )
    expected = [
        (doc_id, len(build_shingles(text, 5)), cluster_ids.get(doc_id))
        for doc_id, text in rows
    ]
    assert sort_rows(actual.collect()) == sort_rows(expected)


@pytest.mark.parametrize(("scan_cost", "boundary"), [(7.0, 4), (500.0, 25)])
def test_high_scan_cost_increases_size_boundary(spark, scan_cost, boundary):
    costs = [(4, 2.0), (25, scan_cost), (200, 50.0)]
    profiles = spark.createDataFrame(costs, "size bigint, scan_cost double")
    assert jaccard_join.choose_size_boundary(profiles, SimilarityConfig()) == boundary


def test_shuffled_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(3).sample(range(500), 500)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (9000, 9000),
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(5)
    with TempWorkspace(spark) as workspace:
        actual = dict(connected_components(edges_df, workspace).collect())
    star_component = dict.fromkeys([*range(1001, 2000), 5000], 1000)
    assert actual == dict.fromkeys(range(1, 500), 0) | star_component


def test_jaccard_clusters_match_reference_sql(spark, medium_dir):
    actual = queries.jaccard_clusters(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("similar_text_groups", medium_dir))
