"""Tokenize text on ASCII whitespace and compute 64-bit hashes of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendrisk.llm.blocks import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    concat_ranges,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Odd multipliers from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SHORT_STRING_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    The words of text i are `distinct[codes[bounds[i]:bounds[i+1]]]`.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """Return the hash of the word at each position."""
        return hash_strings(self.distinct)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.lengths - width + 1, 0))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens if is_word.all() else tokens.filter(is_word))
    offsets = lengths_to_offsets(is_word)[list_offsets(token_lists)]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string that is stable across machines. Strings must not be null.

    Short strings are hashed in vectorized passes of eight bytes each.
    """
    lengths = pc.binary_length(strings).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    joined = pc.binary_join(to_list_array(strings, [0, len(strings)]), "")[0]
    data = joined.as_buffer().to_pybytes() + bytes(8)
    uint64_at_offset = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(lengths))
    for offset in range(0, _SHORT_STRING_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_at_offset[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], chunks)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(strings[index].as_buffer())
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    mixed = first * _GOLDEN_RATIO_64 + second
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)
