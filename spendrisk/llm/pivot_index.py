"""Find near-duplicate embeddings with a pivot-permutation index (Chávez et al., 2008).

Each vector is represented by its nearest pivots, in order, and is added to the inverted lists of
the first few. Within a list, pairs that share enough pivots are verified by exact cosine
similarity. The pivots are seeded random directions, so recall depends on the angle between two
vectors rather than on the data distribution, and a large group of duplicates cannot bias the choice
of pivots.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.blocks import Columns, map_groups, map_partitions
from spendrisk.llm.components import connected_components, local_connected_components
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import join_lookup
from spendrisk.operators.vectors import (
    create_rng,
    sum_over_batches,
    to_list_array,
    to_matrix,
)

MIN_COSINE = 0.95

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_MAX_MATRIX_CELLS = 4_000_000
_QUERIES_PER_BLOCK = 2000


@dataclass(frozen=True)
class PivotIndex:
    """Settings for the pivot-permutation index.

    Each vector stores its `described_by` nearest pivots and is indexed under the first
    `listed_under` of them. Pairs that share at least `min_shared` stored pivots are verified. The
    pivot count is `pivots_per_root` times the square root of the number of vectors, which balances
    the cost of pivot assignment against list scanning. An inverted list with more than `chunk_rows`
    vectors is split into chunks, and a task compares one tile (a pair of chunks) at a time.
    """

    described_by: int = 16
    listed_under: int = 5
    min_shared: int = 4
    pivots_per_root: int = 4
    chunk_rows: int = 1000
    seed: int = 42

    def n_pivots(self, n_vectors: int) -> int:
        return max(4 * self.described_by, self.pivots_per_root * math.isqrt(n_vectors))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each `(vec_id, embedding)` row.

    Pairs below `min_cosine` are never linked and identical vectors always are; `measure_recall`
    reports the fraction of true links found. `component_id` is the smallest id in the connected
    component, and only that row is marked `kept`. Vectors of different dimensions are never linked.
    A row has no links if its id is null or its vector is null, empty, all zeros or contains a null
    or non-finite value. Rows that share an id count as separate vectors in the same component.
    Extra columns are ignored.
    """
    if min_cosine > 1:
        raise ValueError("no cosine exceeds 1")
    vectors = _with_digests(embeddings)
    with TempWorkspace(embeddings.sparkSession) as workspace:
        distinct_vectors = workspace.store(
            vectors.filter("usable")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                *map(
                    F.expr,
                    ("min(node) node", "count(*) copies", "first(vector) vector"),
                )
            )
        )
        vectors_with_pivots = workspace.store(_assign_pivots(distinct_vectors, index))
        schema = "digest_high bigint, digest_low bigint, n_links bigint, node bigint, parent bigint"
        matches = workspace.store(
            map_groups(
                _build_tiles(vectors_with_pivots, index, workspace),
                ["length", "pivot", "low_chunk", "high_chunk"],
                lambda tile: _verify_tile(tile, min_cosine, index),
                schema,
            )
        )
        exact_matches = distinct_vectors.filter("copies > 1").withColumn(
            "n_links", F.col("copies") - 1
        )
        link_counts = workspace.store(
            matches.unionByName(exact_matches, allowMissingColumns=True)
            .groupBy(*_DIGEST_COLUMNS, F.lit(True).alias("usable"))
            .agg(F.sum("n_links").alias("n_links"), F.min("node").alias("parent"))
        )
        nodes = workspace.store(
            join_lookup(
                vectors.drop("vector"),
                link_counts,
                [*_DIGEST_COLUMNS, "usable"],
                "left",
                link_counts.count(),
            )
        )
        duplicate_edges = nodes.filter("node != parent").select("node", "parent")
        components = connected_components(
            duplicate_edges.union(matches.select("node", "parent")), workspace
        )
        return persist_for_session(
            join_lookup(
                nodes, components, ["node"], "left", components.count()
            ).selectExpr(
                "node AS vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, node) AS component_id",
                "component_id IS NULL AS kept",
            )
        )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    min_cosine: float = MIN_COSINE,
    sample_modulus: int = 20,
) -> float | None:
    """Return the link recall of `result` on the rows whose id is divisible by `sample_modulus`.

    The sampled rows are compared with all rows by brute force, one bounded block at a time. Returns
    `None` if they have no true links.
    """
    vectors = _with_digests(embeddings).filter("usable").select("node", "vector")
    queries = vectors.filter(F.col("node") % sample_modulus == 0)
    n_queries = queries.count()
    n_blocks = math.ceil(n_queries / _QUERIES_PER_BLOCK)
    blocks = (
        queries.filter(F.pmod(F.xxhash64("node"), n_blocks) == i)
        for i in range(n_blocks)
    )
    n_true = (
        sum(_count_similar_pairs(block, vectors, min_cosine) for block in blocks)
        - n_queries
    )
    n_found = (
        result.filter(F.col("vec_id") % sample_modulus == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found / n_true if n_true else None


def _count_similar_pairs(
    queries: DataFrame, vectors: DataFrame, min_cosine: float
) -> int:
    unit_queries = [
        _normalize_rows(batch["vector"])
        for batch in _split_by_dimension(queries.toArrow().to_batches())
    ]

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        sub_batches = _split_by_dimension(
            [batch], _MAX_MATRIX_CELLS // _QUERIES_PER_BLOCK
        )
        unit_vectors = (
            _normalize_rows(sub_batch["vector"]) for sub_batch in sub_batches
        )
        cosines = (
            a @ b.T
            for a in unit_vectors
            for b in unit_queries
            if a.shape[1] == b.shape[1]
        )
        return np.array(
            [sum(np.count_nonzero(matrix >= min_cosine) for matrix in cosines)]
        )

    return int(sum_over_batches(vectors, count_batch, (1,))[0])


def _with_digests(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> (abs(x) < double('Infinity')) IS TRUE)"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    return embeddings.selectExpr(
        "bigint(vec_id) AS node",
        "embedding AS vector",
        "xxhash64(0, embedding) AS digest_high",
        "xxhash64(1, embedding) AS digest_low",
        f"({is_valid}) IS TRUE AS usable",
    )


def _assign_pivots(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Add each vector's `pivots`, nearest first. Every task draws the same pivots from the seed."""
    n_pivots = index.n_pivots(vectors.count())

    def add_nearest_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        pivots = np.empty((0, 0))
        for batch in _split_by_dimension(
            batches, max(1, _MAX_MATRIX_CELLS // n_pivots)
        ):
            unit_vectors = _normalize_rows(batch["vector"])
            if len(pivots) != unit_vectors.shape[1]:
                pivots = create_rng(index.seed).standard_normal(
                    (unit_vectors.shape[1], n_pivots)
                )
                pivots /= np.linalg.norm(pivots, axis=0)
            distances = -unit_vectors @ pivots
            nearest = np.argpartition(distances, index.described_by)[
                :, : index.described_by
            ]
            sort_idx = np.argsort(np.take_along_axis(distances, nearest, 1))
            yield *batch.columns, to_list_array(
                np.take_along_axis(nearest, sort_idx, 1)
            )

    return map_partitions(
        vectors, add_nearest_pivots, f"{vectors.schema.toDDL()}, pivots array<int>"
    )


def _build_tiles(
    vectors_with_pivots: DataFrame, index: PivotIndex, workspace: TempWorkspace
) -> DataFrame:
    """Build the inverted lists as tiles, replicating each vector once per chunk of its list."""
    postings = vectors_with_pivots.selectExpr(
        "*",
        "size(vector) AS length",
        f"explode(slice(pivots, 1, {index.listed_under})) AS pivot",
    )
    n_chunks = F.ceil(F.count("*") / index.chunk_rows).alias("n_chunks")
    long_lists = workspace.store(
        postings.groupBy("length", "pivot").agg(n_chunks).filter("n_chunks > 1")
    )
    return (
        join_lookup(
            postings, long_lists, ["length", "pivot"], "left", long_lists.count()
        )
        .fillna({"n_chunks": 1})
        .selectExpr("*", "pmod(digest_low, n_chunks) AS chunk")
        .selectExpr("*", "explode(sequence(0, n_chunks - 1)) AS met")
        .selectExpr(
            "*", "least(chunk, met) AS low_chunk", "greatest(chunk, met) AS high_chunk"
        )
    )


def _verify_tile(tile: pa.RecordBatch, min_cosine: float, index: PivotIndex) -> Columns:
    """Return each linked vector's link count and component representative within this tile.

    A pair may appear in several inverted lists, so it is counted only in the one with the lowest
    pivot id.
    """
    chunks = tile["chunk"].to_numpy()
    left, right = (
        np.flatnonzero(chunks == tile[side]) for side in ("low_chunk", "high_chunk")
    )
    pivots = to_matrix(tile["pivots"])
    indexed_pivots = pivots[:, : index.listed_under]
    lower_pivots = np.where(
        indexed_pivots < tile["pivot"][0].as_py(), indexed_pivots, -1
    )

    adjacency = _count_shared_pivots(pivots[left], pivots[right]) >= index.min_shared
    adjacency &= _count_shared_pivots(lower_pivots[left], lower_pivots[right]) == 0
    if tile["low_chunk"][0] == tile["high_chunk"][0]:
        adjacency = np.triu(adjacency, 1)
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    unit_vectors = _normalize_rows(tile["vector"])
    adjacency = adjacency[row_mask][:, column_mask] & (
        unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    )

    n_copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(unit_vectors), np.int64)
    n_links[left] += adjacency @ n_copies[right]
    n_links[right] += n_copies[left] @ adjacency
    left_matches, right_matches = np.nonzero(adjacency)
    nodes = tile["node"].to_numpy()
    parents = nodes[
        local_connected_components(len(nodes), left[left_matches], right[right_matches])
    ]
    results = (
        *(tile[name].to_numpy() for name in _DIGEST_COLUMNS),
        n_links,
        nodes,
        parents,
    )
    return [column[n_links > 0] for column in results]


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, ignoring the sentinel -1."""
    pivot_ids = np.union1d(left, right)
    membership = np.zeros((len(pivot_ids), len(right)), np.int16)
    membership[np.searchsorted(pivot_ids, right), np.arange(len(right))[:, None]] = (
        right >= 0
    )
    return sum(membership[column] for column in np.searchsorted(pivot_ids, left).T)


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int = _QUERIES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most `max_rows` rows whose vectors all have the same dimension."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            yield from (
                dim_batch.slice(start, max_rows)
                for start in range(0, len(dim_batch), max_rows)
            )


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
