"""Exact, size-aware Jaccard similarity self-join on word shingles.

Following Deng, Tao and Li (2018), a small set enumerates the two-shingle subsets of its prefix and
is matched with the sets that share one, while a large set scans the posting lists of its prefix
shingles. The size boundary between the two strategies minimises the estimated cost.

Candidate pairs are never materialised. Identical sets are deduplicated first. Each remaining set is
assigned an anchor (the `home` column), the set that most often has the smallest id in its posting
lists, and sets with the same anchor are partitioned into blocks. Scanning a posting list replicates
a set once to each block that may contain a match, and a task verifies one tile (a pair of blocks)
at a time.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.blocks import Columns, map_groups
from spendrisk.llm.components import EDGE_SCHEMA, connected_components, stars
from spendrisk.llm.shingles import (
    SHINGLES_PER_EXTENSION,
    SimilarityConfig,
    build_set_profiles,
    find_similar_indices,
    build_shingle_table,
)
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import join_lookup, maybe_broadcast

BLOCK_SHINGLES = 400_000
_ANCHOR_BLOCK_SHINGLES = 20_000

# Fixed per-set cost, in shingles, so that the block size also bounds the number of sets per block.
_SET_OVERHEAD = 256
# Sets with a longer prefix are not considered for subset enumeration.
_MAX_ENUMERATED_PREFIX = 64


class SimilarityJoinResult(NamedTuple):
    """Similar pairs of distinct sets (`links`) and each representative's duplicates (`members`)."""

    links: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    profiles: DataFrame  # (doc_id, size, ...) for every row
    copies: DataFrame  # (node, parent): a duplicate and the smallest id with an identical set
    entries: DataFrame  # (key, doc_id, size, reach): postings whose key is shared with other sets
    homes: DataFrame  # (doc_id, size, home): the anchor of each set that has postings
    sets: DataFrame  # (doc_id, shingles) for the same sets


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster similar texts and return `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the smallest id in the connected component. Each set is compared with its
    anchor first. Sets connected by that pass are not compared with each other, so a very large
    cluster of near-duplicates takes linear time.

    Sets with at most `size_boundary` shingles are treated as small; neither it nor `block_shingles`
    affects the result. A null or blank text has an empty set and matches nothing. Rows that share
    an id form one node with the edges of all their texts. A row with a null id has a null
    component. Extra columns are ignored.
    """
    with TempWorkspace(docs.sparkSession) as workspace:
        candidates = _generate_candidates(docs, similarity, size_boundary, workspace)
        anchor_tiles = _build_anchor_tiles(candidates.homes, block_shingles, workspace)
        anchor_edges = _verify_tiles(
            anchor_tiles, candidates.sets, similarity, stars, workspace
        )
        anchor_components = connected_components(anchor_edges, workspace)

        tiles = _scan_posting_lists(
            candidates.entries,
            _reassign_anchors(candidates.homes, anchor_components),
            block_shingles,
            workspace,
        )
        edges = _verify_tiles(tiles, candidates.sets, similarity, stars, workspace)
        components = connected_components(
            edges.union(anchor_components).union(candidates.copies), workspace
        )

        nodes = candidates.profiles.selectExpr("doc_id AS node", "size AS n_shingles")
        return persist_for_session(
            join_lookup(
                nodes, components, ["node"], "left", components.count()
            ).selectExpr(
                "node AS doc_id",
                "n_shingles",
                "coalesce(component_id, node) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityJoinResult:
    """Return the full join as `links (doc_id, similar_id)` and `members (doc_id, representative)`.

    Links are pairs of representatives, with the smaller id in `similar_id`. Members are the other
    documents whose set is identical to a representative's. Nulls, blank texts and duplicate ids are
    handled as in `cluster_near_duplicates`.
    """

    def to_ordered_pairs(
        ids: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Columns:
        return np.maximum(ids[left_idx], ids[right_idx]), np.minimum(
            ids[left_idx], ids[right_idx]
        )

    with TempWorkspace(docs.sparkSession) as workspace:
        candidates = _generate_candidates(docs, similarity, size_boundary, workspace)
        anchors = candidates.homes.withColumn("connected", F.lit(False))
        tiles = _scan_posting_lists(
            candidates.entries, anchors, block_shingles, workspace
        )
        edges = _verify_tiles(
            tiles, candidates.sets, similarity, to_ordered_pairs, workspace
        ).filter("node != parent")
        return SimilarityJoinResult(
            persist_for_session(edges.distinct().toDF("doc_id", "similar_id")),
            persist_for_session(candidates.copies.toDF("doc_id", "representative")),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in their cluster, or a null id, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity)
        .filter("doc_id > component_id")
        .select("doc_id")
    )
    duplicate_ids = maybe_broadcast(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def choose_size_boundary(profiles: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the size cutoff at which subset enumeration saves the most over list scans, or 0."""
    savings_by_length = (
        profiles.withColumn("length", F.expr(_enumerated_length_expr(similarity)))
        .filter(F.col("length") <= _MAX_ENUMERATED_PREFIX)
        .groupBy("length")
        .agg(F.max("size"), F.expr("sum(scan_cost - length * (length - 1) / 2)"))
    )
    _, sizes, savings = zip((0, 0, 0), *sorted(savings_by_length.collect()))
    return sizes[np.argmax(np.cumsum(savings))]


def _generate_candidates(
    docs: DataFrame,
    similarity: SimilarityConfig,
    size_boundary: int | None,
    workspace: TempWorkspace,
) -> _Candidates:
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    profiles = workspace.store(build_set_profiles(texts, similarity, workspace))

    valid_profiles = profiles.filter("size > 0 AND doc_id IS NOT NULL")
    id_ranges = valid_profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    representatives = workspace.store(
        id_ranges.filter("first_id < last_id").drop("last_id")
    )
    valid_profiles = join_lookup(
        valid_profiles, representatives, ["digest"], "left", representatives.count()
    )
    duplicates = valid_profiles.filter("doc_id > first_id").select("doc_id", "first_id")
    distinct_profiles = valid_profiles.filter("first_id IS NULL OR doc_id = first_id")

    if size_boundary is None:
        size_boundary = choose_size_boundary(distinct_profiles, similarity)
    postings = _build_postings(distinct_profiles, similarity, size_boundary)
    shared_postings = workspace.store(
        _filter_shared_postings(postings, similarity, workspace)
    )

    most_common_head = F.mode(F.nullif("head", "doc_id"), deterministic=True)
    anchors = workspace.store(
        shared_postings.groupBy("doc_id").agg(
            F.max("size").alias("size"),
            F.coalesce(most_common_head, "doc_id").alias("home"),
        )
    )
    candidate_texts = texts.join(
        maybe_broadcast(anchors.select("doc_id"), anchors.count()), "doc_id"
    )
    shingle_sets = workspace.store(build_shingle_table(candidate_texts, similarity))
    return _Candidates(
        profiles, duplicates, shared_postings.drop("head"), anchors, shingle_sets
    )


def _enumerated_length_expr(similarity: SimilarityConfig) -> str:
    numerator, denominator = similarity.ratio
    return f"int(size * {denominator - numerator} DIV {denominator} + 2)"


def _build_postings(
    profiles: DataFrame, similarity: SimilarityConfig, size_boundary: int
) -> DataFrame:
    """Build one posting per set and index `key`, with the number of shingles `skipped` before it.

    Small sets that could be similar to a large set are also indexed by their individual shingles.
    """
    numerator, denominator = similarity.ratio
    subset_postings = (
        profiles.filter(F.col("size") <= size_boundary)
        .selectExpr(
            "*", f"posexplode(slice(prefix, 1, {_enumerated_length_expr(similarity)}))"
        )
        .selectExpr("*", "explode(slice(prefix, 1, pos)) AS earlier")
        .selectExpr(
            "xxhash64(earlier, col) AS key", "doc_id", "size", "pos - 1 AS skipped"
        )
    )
    shingle_postings = profiles.filter(
        f"size * {denominator} >= {(size_boundary + 1) * numerator}"
    ).selectExpr(
        "doc_id", "size", "posexplode(prefix) AS (skipped, key)", "false AS is_subset"
    )
    return shingle_postings.unionByName(
        subset_postings.withColumn("is_subset", F.lit(True))
    )


def _filter_shared_postings(
    postings: DataFrame, similarity: SimilarityConfig, workspace: TempWorkspace
) -> DataFrame:
    """Keep the postings that could be the first one a set shares with a similar set.

    `head` is the smallest id in the posting list. `reach` is an upper bound on the size of the
    other set, given that it contains none of the skipped shingles.
    """
    numerator, denominator = similarity.ratio
    id_ranges = postings.groupBy("key").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")
    )
    shared_keys = workspace.store(id_ranges.filter("head < tail").drop("tail"))
    postings_by_set = (
        join_lookup(postings, shared_keys, ["key"], "inner")
        .groupBy("doc_id", "size", "is_subset")
        .agg(
            F.sort_array(F.collect_set(F.struct("skipped", "key", "head"))).alias(
                "shared"
            )
        )
    )
    # Similar sets share this many extra shingle keys, even if the other set has the minimum size.
    min_overlap = f"((size * {numerator} + {denominator - 1}) DIV {denominator})"
    n_extra_keys = f"if(is_subset, 0, least({min_overlap}, 1 + {min_overlap} DIV {SHINGLES_PER_EXTENSION}))"
    leading_postings = (
        f"inline(slice(shared, 1, int(greatest(size(shared) - {n_extra_keys}, 0))))"
    )
    max_match_size = (
        f"(size - skipped) * {numerator + denominator} DIV {numerator} - size"
    )
    return postings_by_set.selectExpr("doc_id", "size", leading_postings).selectExpr(
        "key", "head", "doc_id", "size", f"{max_match_size} AS reach"
    )


def _assign_blocks(
    anchors: DataFrame, block_shingles: int, workspace: TempWorkspace
) -> DataFrame:
    """Hash-partition each `cluster` (sets with equal `home` and `connected`) into `n_blocks`."""
    members = anchors.withColumn("cluster", F.struct("home", "connected"))
    n_blocks = F.least(
        F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / block_shingles), F.count("*")
    )
    block_counts = members.groupBy("cluster").agg(n_blocks.alias("n_blocks"))
    large_clusters = workspace.store(block_counts.filter("n_blocks > 1"))
    return join_lookup(
        members, large_clusters, ["cluster"], "left", large_clusters.count()
    ).selectExpr(
        "doc_id",
        "cluster",
        "coalesce(n_blocks, 1) AS n_blocks",
        "pmod(xxhash64(doc_id), coalesce(n_blocks, 1)) AS block",
    )


def _build_anchor_tiles(
    anchors: DataFrame, block_shingles: int, workspace: TempWorkspace
) -> DataFrame:
    """Build tiles with an anchor on the left and one block of its assigned sets on the right.

    Each extra block costs only one more copy of the anchor, so these blocks are kept small.
    """
    anchored_sets = anchors.filter("doc_id != home").withColumn(
        "connected", F.lit(False)
    )
    tiles = _assign_blocks(
        anchored_sets, min(block_shingles, _ANCHOR_BLOCK_SHINGLES), workspace
    ).selectExpr(
        "xxhash64(cluster, block) AS tile",
        "stack(2, cluster.home, true, false, doc_id, false, true) AS (doc_id, is_left, is_right)",
    )
    return tiles.distinct()


def _reassign_anchors(anchors: DataFrame, components: DataFrame) -> DataFrame:
    """Use the component id as the anchor of each set that is already `connected` to another."""
    roots = components.selectExpr("component_id AS node", "component_id").distinct()
    members = components.union(roots).withColumnRenamed("node", "doc_id")
    return join_lookup(
        anchors, members, ["doc_id"], "left", 2 * components.count()
    ).selectExpr(
        "doc_id",
        "size",
        "coalesce(component_id, home) AS home",
        "component_id IS NOT NULL AS connected",
    )


def _scan_posting_lists(
    postings: DataFrame,
    anchors: DataFrame,
    block_shingles: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Scan each set's posting lists and assign it to one tile per block that may contain a match.

    Posting lists are aggregated by cluster, and a set skips its own cluster if that cluster is
    already connected.
    """
    block_assignments = workspace.store(
        _assign_blocks(anchors, block_shingles, workspace)
    )
    block_postings = postings.join(
        maybe_broadcast(block_assignments, block_assignments.count()), "doc_id"
    )
    cluster_stats = block_postings.groupBy("key", F.col("cluster").alias("other")).agg(
        F.max("n_blocks").alias("other_blocks"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.expr("if(min(doc_id) = max(doc_id), min(doc_id), NULL) AS only_id"),
    )
    candidate_blocks = (
        join_lookup(block_postings, cluster_stats, ["key"], "inner", keys_like=postings)
        .filter(
            "(cluster != other OR NOT cluster.connected) AND NOT only_id <=> doc_id"
        )
        .filter("least_size <= reach AND size <= most_reach")
        .select(
            "doc_id", F.struct("cluster", "block").alias("own"), "other", "other_blocks"
        )
        .distinct()
        .selectExpr(
            "doc_id", "own", "other", "explode(sequence(0, other_blocks - 1)) AS block"
        )
        .selectExpr("doc_id", "own", "struct(other AS cluster, block) AS met")
    )
    tile_expr = "xxhash64(least(own, met), greatest(own, met)) AS tile"
    return candidate_blocks.selectExpr(
        tile_expr, "doc_id", "own <= met AS is_left", "own >= met AS is_right"
    )


def _verify_tiles(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    build_edges: Callable[[np.ndarray, np.ndarray, np.ndarray], Columns],
    workspace: TempWorkspace,
) -> DataFrame:
    """Compare the left and right sets of each tile and return edges for the matches.

    `build_edges` receives the tile's ids and the left and right row indices of the matching pairs.
    """

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
        shingles = tile["shingles"]
        left_matches, right_matches = find_similar_indices(
            shingles.take(left), shingles.take(right), similarity
        )
        return build_edges(
            tile["doc_id"].to_numpy(), left[left_matches], right[right_matches]
        )

    tiles = workspace.store(tiles)
    tiles_with_shingles = shingle_sets.join(
        maybe_broadcast(tiles, tiles.count()), "doc_id"
    )
    return workspace.store(
        map_groups(tiles_with_shingles, ["tile"], verify_tile, EDGE_SCHEMA)
    )
