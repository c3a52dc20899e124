"""Recompression (Jeż, 2015): parse texts so that identical passages get the same interior symbols.

Each round replaces every run of a repeated symbol with a new symbol, then labels half of all symbols
"left" and merges every adjacent left-right pair. A new symbol's `name` is a hash of its children,
and one bit of that hash determines its side in each round. All tasks therefore produce consistent
symbols without sharing a dictionary.

Each symbol tracks its context: the range of words that determined how it was parsed. A symbol whose
context lies within a window is interior to that window and occurs in every copy of it.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendrisk.llm.blocks import concat_columns
from spendrisk.llm.words import combine_hashes

_SHRINKAGE_PER_ROUND = 4 / 3


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each with a word span `[start, end)` and a context `[left, right)`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def window_symbols(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the longest interior symbol of each sliding window of `width` word hashes.

    Identical windows get the same symbol regardless of position, and adjacent windows usually share
    one. A window with no merged symbol, such as one inside a long run, falls back to its first word.
    """
    n_windows = len(word_hashes) - width + 1
    if n_windows <= 0:
        return word_hashes[:0]
    candidates = Symbols(*concat_columns(_iter_new_symbols(word_hashes, width)))
    first = np.maximum(candidates.right - width, 0)
    last = np.minimum(candidates.left, n_windows - 1)
    # Symbols are ordered by round and position, so the index breaks ties identically in every copy.
    ranks = (candidates.end - candidates.start).astype(np.int64) << 32 | np.arange(
        len(candidates.name)
    )
    max_ranks = _max_covering_rank(first, last, ranks, n_windows)
    selected = word_hashes[:n_windows].copy()
    selected[max_ranks > 0] = candidates.name[max_ranks[max_ranks > 0] & 0xFFFFFFFF]
    return selected


def _iter_new_symbols(word_hashes: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the symbols created by each compression step until the typical symbol is longer than a window."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for round_index in range(1 + int(math.log(width, _SHRINKAGE_PER_ROUND))):
        symbols, run_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(run_indices)
        symbols, pair_indices = _compress_pairs(symbols, round_index)
        yield symbols.take(pair_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # One extra word of context on each side is usually enough to show that a neighbour differs.
    # Otherwise, include the neighbour's entire context.
    left = np.minimum(symbols.left, symbols.start - 1)
    right = np.maximum(symbols.right, symbols.end + 1)
    first_words = word_hashes[symbols.start]
    last_words = word_hashes[symbols.end - 1]
    next_matches = np.flatnonzero(first_words[:-1] == first_words[1:])
    prev_matches = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    for indices, neighbours in (next_matches, next_matches + 1), (
        prev_matches,
        prev_matches - 1,
    ):
        left[indices] = np.minimum(left[indices], symbols.left[neighbours])
        right[indices] = np.maximum(right[indices], symbols.right[neighbours])

    repeat_indices = prev_matches[
        symbols.name[prev_matches] == symbols.name[prev_matches - 1]
    ]
    merged, target_indices = _merge(
        symbols._replace(left=left, right=right), repeat_indices
    )
    run_indices, n_repeats = np.unique(target_indices, return_counts=True)
    merged.name[run_indices] = combine_hashes(
        merged.name[run_indices], n_repeats.astype(np.uint64)
    )
    return merged, run_indices


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    # Whether a left symbol merges depends only on the next symbol; for a right symbol, only on the previous.
    is_left = symbols.name & np.uint64(1 << (63 - round_index)) > 0
    neighbours = np.clip(np.arange(len(is_left)) + 2 * is_left - 1, 0, len(is_left) - 1)
    left = np.minimum(symbols.left, symbols.left[neighbours])
    right = np.maximum(symbols.right, symbols.right[neighbours])

    right_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:]) + 1
    merged, pair_indices = _merge(
        symbols._replace(left=left, right=right), right_indices
    )
    merged.name[pair_indices] = combine_hashes(
        merged.name[pair_indices], symbols.name[right_indices]
    )
    return merged, pair_indices


def _merge(symbols: Symbols, source_indices: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each symbol at `source_indices` into its predecessor; return the result and the target indices."""
    keep_mask = np.ones(len(symbols.name), bool)
    keep_mask[source_indices] = False
    merged = symbols.take(np.flatnonzero(keep_mask))
    target_indices = source_indices - 1 - np.arange(len(source_indices))
    np.maximum.at(merged.end, target_indices, symbols.end[source_indices])
    np.minimum.at(merged.left, target_indices, symbols.left[source_indices])
    np.maximum.at(merged.right, target_indices, symbols.right[source_indices])
    return merged, target_indices


def _max_covering_rank(
    first: np.ndarray, last: np.ndarray, ranks: np.ndarray, n: int
) -> np.ndarray:
    """Return, for each of `n` positions, the maximum rank of the ranges `[first, last]` covering it, or 0.

    Works like a sparse table in reverse: each range is covered by two spans of power-of-two length,
    and maxima are pushed down by halving the spans at each step.
    """
    n_bits = np.frexp(np.maximum(last - first + 1, 0))[1]
    max_ranks = np.zeros(n, np.int64)
    for bits in range(n_bits.max(initial=0), 0, -1):
        span = 1 << (bits - 1)
        range_indices = np.flatnonzero(n_bits == bits)
        max_ranks[span:] = np.maximum(max_ranks[span:], max_ranks[:-span])
        np.maximum.at(max_ranks, first[range_indices], ranks[range_indices])
        np.maximum.at(max_ranks, last[range_indices] - span + 1, ranks[range_indices])
    return max_ranks
