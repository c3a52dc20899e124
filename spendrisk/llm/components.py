"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.blocks import Columns, concat_columns, map_partitions
from spendrisk.llm.workspace import TempWorkspace
from spendrisk.operators.joins import join_lookup

EDGE_SCHEMA = "node bigint, parent bigint"
_MAX_IN_MEMORY_EDGES = 1_000_000


def connected_components(edges: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Return `(node, component_id)` for every non-root node. The id is the component's smallest node.

    `edges` must have two non-null id columns. Each iteration contracts the edges within every
    partition, links each node's parents to the smallest one, and pointer-jumps to the grandparent.
    These are the small-star and large-star steps of Kiveris et al. (2014), so path lengths halve in
    every iteration. To limit skew, a node gets one parent per partition regardless of its degree,
    and high-degree parents are salted.
    """
    edges = edges.toDF("node", "parent")
    while True:
        edges_by_node = map_partitions(edges, _contract_edges, EDGE_SCHEMA).groupBy(
            "node"
        )
        parent_aggs = F.min("parent").alias("parent"), F.collect_set("parent").alias(
            "parents"
        )
        nodes = workspace.store(edges_by_node.agg(*parent_aggs))
        grandparents = nodes.selectExpr("node AS parent", "parent AS grandparent")
        ancestors = join_lookup(
            nodes, grandparents, ["parent"], lookup_rows=nodes.count()
        )
        if ancestors.filter("size(parents) > 1 OR grandparent IS NOT NULL").isEmpty():
            return nodes.selectExpr("node", "parent AS component_id")
        edges = ancestors.selectExpr(
            "explode(array_append(array_remove(parents, parent), node)) AS node",
            "coalesce(grandparent, parent) AS parent",
        )


def local_connected_components(
    n_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the component id of each node from 0 to `n_nodes - 1`, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        first, second = roots[first], roots[second]
        roots_differ = first != second
        first = first[roots_differ]
        second = second[roots_differ]
    return roots


def stars(ids: np.ndarray, first: np.ndarray, second: np.ndarray) -> Columns:
    """Return an edge from each non-root id to the smallest id in its component.

    `first` and `second` are the endpoints of the input edges, given as indices into `ids`.
    """
    nodes, inverse = np.unique(ids, return_inverse=True)
    roots = nodes[
        local_connected_components(len(nodes), inverse[first], inverse[second])
    ]
    return nodes[roots != nodes], roots[roots != nodes]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    def contract(chunks: list) -> Columns:
        first, second = concat_columns(chunks)
        indices = np.arange(len(first))
        return stars(np.concatenate([first, second]), indices, indices + len(first))

    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append([column.to_numpy() for column in batch.columns])
        n_edges += batch.num_rows
        if n_edges >= _MAX_IN_MEMORY_EDGES:
            yield contract(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield contract(buffer)
