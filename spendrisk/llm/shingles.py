"""Word shingle sets, prefix filtering for candidate generation, and exact Jaccard verification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.blocks import (
    Columns,
    to_list_array,
    iter_blocks,
    lengths_to_offsets,
    list_offsets,
    map_blocks,
    map_partitions,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
)
from spendrisk.llm.words import find_sorted, split_words, hash_windows
from spendrisk.llm.workspace import TempWorkspace, filter_most_frequent

# Each prefix is extended by two shingles, plus one per this many shingles in the set. A longer
# extension lets a text share more content with another before the two become a candidate pair.
SHINGLES_PER_EXTENSION = 12

_MAX_FREQUENT_SHINGLES = 1_000_000
_FREQUENCY_SLOT_BITS = 24
_BLOCKS_PER_COUNT_BATCH = 8
_MIN_LOCAL_FREQUENCY = 3
_LEVEL_SHIFT = np.uint64(58)
_PADDING_SHINGLE = np.iinfo(np.uint64).max
_SETS_PER_SCAN_STEP = 512
_DENSE_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in `words` and the minimum Jaccard similarity `threshold` for two texts to match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as `(numerator, denominator)`, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and their offsets.

    A non-empty text with fewer than `width` words yields one shingle containing all of its words.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(np.maximum(words.lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.names()
    counts = np.where(words.lengths > 0, np.diff(padded_offsets) - width + 1, 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    _sort_segments(shingles, offsets)
    distinct_indices = run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_shingle_table(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(doc_id, shingles)` for each input row."""

    def shingle_block(block: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(block["text"], similarity.words)
        return block["doc_id"], to_list_array(shingles.view(np.int64), offsets)

    return map_blocks(texts, shingle_block, "doc_id bigint, shingles array<bigint>")


def build_set_profiles(
    texts: DataFrame, similarity: SimilarityConfig, workspace: TempWorkspace
) -> DataFrame:
    """Return each shingle set's `size`, `digest` and `prefix`, and the `scan_cost` of its posting lists.

    The prefix holds the rarest shingles: the maximum number a similar set can be missing, plus an
    extension. Two similar sets share at least as many prefix shingles as the length of the shorter
    extension (Wang et al., 2012). A common padding shingle is appended to every set so that even the
    smallest can be extended.
    """
    sc = texts.sparkSession.sparkContext
    levels_broadcast = sc.broadcast(
        _estimate_frequency_levels(texts, similarity, workspace)
    )
    numerator, denominator = similarity.ratio

    def profile_block(block: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(block["text"], similarity.words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        sort_keys = (
            levels_broadcast.value[_frequency_slots(shingles)].astype(np.uint64)
            << _LEVEL_SHIFT
        )
        sort_keys |= shingles >> (np.uint64(64) - _LEVEL_SHIFT)
        _sort_segments(sort_keys, offsets)

        sizes = np.diff(offsets)
        max_missing = sizes * (denominator - numerator) // denominator
        prefix_lengths = np.minimum(
            max_missing + 2 + sizes // SHINGLES_PER_EXTENSION, sizes + 1
        )
        padded = np.insert(sort_keys, offsets[1:], _PADDING_SHINGLE)
        prefixes = padded[
            concat_ranges(offsets[:-1] + np.arange(len(sizes)), prefix_lengths)
        ]
        scan_costs = 1 + np.exp2(prefixes >> _LEVEL_SHIFT) / _SETS_PER_SCAN_STEP
        prefix_offsets = lengths_to_offsets(prefix_lengths)
        prefix_lists = to_list_array(prefixes.view(np.int64), prefix_offsets)
        return (
            block["doc_id"],
            sizes,
            digests,
            prefix_lists,
            segment_sums(scan_costs, prefix_offsets),
        )

    schema = "doc_id bigint, size bigint, digest binary, prefix array<bigint>, scan_cost double"
    return map_blocks(texts, profile_block, schema)


def find_similar_indices(
    left: pa.ListArray, right: pa.ListArray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of similar sets, computing overlaps as binary matrix products."""
    shingles = [side.flatten().to_numpy() for side in (left, right)]
    offsets = [list_offsets(side) for side in (left, right)]
    common = np.intersect1d(*map(_sorted_distinct, shingles), assume_unique=True)
    coords = [
        (offsets_to_segment_ids(ends), find_sorted(common, hashes))
        for hashes, ends in zip(shingles, offsets)
    ]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(0, len(common), _DENSE_COLUMNS):
        n_columns = min(_DENSE_COLUMNS, len(common) - chunk_start)
        matrices = []
        for n_rows, (rows, columns) in zip(overlaps.shape, coords):
            in_chunk = (columns >= chunk_start) & (columns < chunk_start + n_columns)
            matrices.append(np.zeros((n_rows, n_columns), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)

    numerator, denominator = similarity.ratio
    union_sizes = np.add.outer(*map(np.diff, offsets)) - overlaps
    return np.nonzero(denominator * overlaps >= numerator * union_sizes)


def _estimate_frequency_levels(
    texts: DataFrame, similarity: SimilarityConfig, workspace: TempWorkspace
) -> np.ndarray:
    """Build a fixed-size hash table of each shingle's approximate log2 document frequency.

    Every text is counted, but each task emits only locally frequent shingles. The levels are used
    only for ordering: any order finds all similar sets, but this one yields few false positives.
    """

    def count_frequent_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        block_shingles = (
            compute_shingle_sets(block["text"], similarity.words)[0]
            for block in iter_blocks(batches)
        )
        for chunk in batched(block_shingles, _BLOCKS_PER_COUNT_BATCH):
            hashes = np.sort(np.concatenate(chunk))
            lag = _MIN_LOCAL_FREQUENCY - 1
            shingles, excess_counts = np.unique(
                hashes[lag:][hashes[lag:] == hashes[:-lag]], return_counts=True
            )
            yield shingles.view(np.int64), excess_counts + lag

    counts = map_partitions(
        texts.select("text"), count_frequent_shingles, "shingle bigint, count bigint"
    )
    totals = workspace.store(
        counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    frequent = filter_most_frequent(totals, _MAX_FREQUENT_SHINGLES).toArrow()
    levels = np.zeros(1 << _FREQUENCY_SLOT_BITS, np.uint8)
    slots = _frequency_slots(frequent["shingle"].to_numpy().view(np.uint64))
    np.maximum.at(levels, slots, np.log2(frequent["count"].to_numpy()).astype(np.uint8))
    return levels


def _frequency_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FREQUENCY_SLOT_BITS)).view(np.int64)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets):
        values[start:end].sort()


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
