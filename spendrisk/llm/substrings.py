"""Substring deduplication: remove long passages that already occur in an earlier document.

Recompression assigns each window of words a high-level symbol shared by all copies of that window.
Consecutive windows with the same symbol form a segment, so Spark shuffles far fewer rows than there
are words. Windows whose symbol occurs in only one document are pruned. The remaining segments are
compared by fingerprint, which resolves the interior of a duplicate passage. Individual windows are
compared only where a symbol occurs in different contexts, at the boundaries of duplicate passages.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.blocks import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    map_blocks,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from spendrisk.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    with_row_key,
    left_join_on_row_key,
)
from spendrisk.llm.recompression import window_symbols
from spendrisk.llm.words import (
    TokenizedTexts,
    combine_hashes,
    split_words,
    hash_windows,
)
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import join_lookup

WINDOW_WORDS = 50

_SEGMENT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, symbol bigint, fingerprint bigint, start int, n_windows int"
)
_CONTENT_KEY = ["symbol", "fingerprint"]


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller `doc_id`.

    A window is `window_size` consecutive words of the original input. Each output row has `doc_id`,
    `n_words`, `n_removed`, the `removed` word index ranges `[start, end)`, and `text`, the remaining
    words joined by single spaces. Windows match if their 64-bit symbols and 64-bit fingerprints are
    both equal. A null text has no words. Duplicates within a document, or across rows with the same
    id, are kept. A row with a null id is neither earlier nor later than any other. Extra columns are
    ignored.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    texts = with_row_key(docs)
    with TempWorkspace(docs.sparkSession) as workspace:
        segments = map_blocks(
            texts, lambda block: _extract_segments(block, window_size), _SEGMENT_SCHEMA
        )
        shared = _flag_repeated_segments(
            _filter_shared_segments(workspace.store(segments), workspace), workspace
        )

        unresolved = _group_by_document(shared.filter("varies AND NOT repeated"))
        unresolved_texts = left_join_on_row_key(texts, unresolved).filter(
            "segments IS NOT NULL"
        )
        windows = map_blocks(
            unresolved_texts,
            lambda block: _expand_to_windows(block, window_size),
            _SEGMENT_SCHEMA,
        )
        flagged_windows = _flag_repeated_segments(workspace.store(windows), workspace)

        duplicates = persist_for_session(
            _group_by_document(
                shared.drop("varies").unionByName(flagged_windows).filter("repeated")
            )
        )

    schema = """doc_id bigint, n_words bigint, n_removed bigint,
        removed array<struct<start: bigint, end: bigint>>, text string"""
    return map_blocks(
        left_join_on_row_key(texts, duplicates),
        lambda block: _remove_segments(block, window_size),
        schema,
    )


def _filter_shared_segments(segments: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Keep segments whose symbol occurs in multiple documents; `varies` flags symbols with multiple fingerprints."""
    symbol_stats = segments.groupBy("symbol").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"),
        F.expr("min(fingerprint) < max(fingerprint) AS varies"),
    )
    shared_symbols = workspace.store(symbol_stats.filter("shared").drop("shared"))
    return workspace.store(join_lookup(segments, shared_symbols, ["symbol"], "inner"))


def _flag_repeated_segments(segments: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Add a `repeated` flag for segments that also occur in a document with a smaller id."""
    id_ranges = segments.groupBy(*_CONTENT_KEY).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    first_occurrences = workspace.store(
        id_ranges.filter("first_id < last_id").drop("last_id")
    )
    joined = join_lookup(segments, first_occurrences, _CONTENT_KEY, "left")
    return joined.withColumn("repeated", F.expr("(doc_id > first_id) IS TRUE")).drop(
        "first_id"
    )


def _group_by_document(segments: DataFrame) -> DataFrame:
    segment_set = F.collect_set(F.struct("symbol", "start", "n_windows"))
    return segments.groupBy(*ROW_KEY).agg(segment_set.alias("segments"))


def _extract_segments(block: pa.RecordBatch, window_size: int) -> Columns:
    words = split_words(block["text"])
    word_hashes = words.names()
    starts = words.window_starts(window_size)
    symbols = window_symbols(word_hashes, window_size)[starts]
    offsets = run_offsets(symbols, offsets_to_segment_ids(words.bounds)[starts])
    first_windows = offsets[:-1]
    n_windows = np.diff(offsets)
    positional_hashes = combine_hashes(
        hash_windows(word_hashes, window_size)[starts],
        concat_ranges(0, n_windows).view(np.uint64),
    )
    fingerprints = np.add.reduceat(positional_hashes, first_windows)
    return _build_segment_rows(
        block,
        words,
        symbols[first_windows],
        fingerprints,
        starts[first_windows],
        n_windows,
    )


def _expand_to_windows(block: pa.RecordBatch, window_size: int) -> Columns:
    """Explode each row's `segments` into single-window segments."""
    words = split_words(block["text"])
    segment_starts, n_windows = _locate_segments(block, words)
    starts = concat_ranges(segment_starts, n_windows)
    symbols = np.repeat(
        block["segments"].flatten().field("symbol").to_numpy(), n_windows
    )
    fingerprints = hash_windows(words.names(), window_size)[starts]
    return _build_segment_rows(
        block, words, symbols, fingerprints, starts, np.ones_like(starts)
    )


def _build_segment_rows(
    block: pa.RecordBatch,
    words: TokenizedTexts,
    symbols: np.ndarray,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> Columns:
    row_indices = words.text_at(starts)
    key_columns = (block[key].take(row_indices) for key in ROW_KEY)
    hash_columns = symbols.view(np.int64), fingerprints.view(np.int64)
    return *key_columns, *hash_columns, starts - words.bounds[row_indices], n_windows


def _locate_segments(
    block: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's starting word index within the block and its window count."""
    segments = block["segments"].flatten()
    row_indices = offsets_to_segment_ids(list_offsets(block["segments"]))
    starts = words.bounds[row_indices] + segments.field("start").to_numpy()
    return starts, segments.field("n_windows").to_numpy()


def _remove_segments(block: pa.RecordBatch, window_size: int) -> Columns:
    words = split_words(block["text"])
    starts, n_windows = _locate_segments(block, words)
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, starts + n_windows + window_size - 1, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0

    kept_offsets = lengths_to_offsets(keep_mask)[words.bounds]
    kept_text = pc.binary_join(
        to_list_array(words.distinct.take(words.codes[keep_mask]), kept_offsets), " "
    )

    removed_indices = np.flatnonzero(~keep_mask)
    span_offsets = run_offsets(
        removed_indices - np.arange(len(removed_indices)),
        words.text_at(removed_indices),
    )
    row_indices = words.text_at(removed_indices[span_offsets[:-1]])
    span_starts = removed_indices[span_offsets[:-1]] - words.bounds[row_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + np.diff(span_offsets)], ["start", "end"]
    )
    removed_spans = to_list_array(
        spans, lengths_to_offsets(np.bincount(row_indices, minlength=block.num_rows))
    )
    return (
        block["doc_id"],
        words.lengths,
        words.lengths - np.diff(kept_offsets),
        removed_spans,
        kept_text,
    )
