"""Find passages within a word-level edit distance by locality-sensitive hashing of CGK embeddings.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk: each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. After
an edit, two walks diverge and then resynchronize, so a small edit distance gives a small Hamming
distance. Each hash table samples a few steps of one walk, and tables are added until the target
recall is reached.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from spendrisk.llm.blocks import lengths_to_offsets, concat_ranges
from spendrisk.llm.words import TokenizedTexts, hash_windows
from spendrisk.operators.vectors import create_rng

_SAMPLED_STEPS = 3
_MAX_TABLES = 1024
_TABLES_PER_TRIAL = 32
_CALIBRATION_TRIALS = 1000
_NGRAM_LENGTHS = (2, 3)
_NGRAM_SLOT_BITS = 23
_WALK_BATCH_SIZE = 50_000
_ALIGNMENT_BATCH_SIZE = 2000


class Tables(NamedTuple):
    """LSH parameters per step and table: random-bit multipliers (`coins`) and hash key `weights`."""

    coins: np.ndarray
    weights: np.ndarray

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each table's hash key for the walk from each start. Unsampled steps have weight 0."""
        positions = np.tile(starts, (self.coins.shape[1], 1))
        keys = np.zeros(positions.shape, np.uint64)
        for multipliers, weights in zip(self.coins, self.weights):
            words = word_hashes.take(positions, mode="clip")
            sampled = np.flatnonzero(weights)
            keys[sampled] += words[sampled] * weights[sampled, None]
            positions += (words * multipliers[:, None] >> np.uint64(63)).view(np.int64)
        return keys

    def row_keys(self, rows: np.ndarray) -> np.ndarray:
        """Compute the hash keys for a matrix with one zero-padded sequence per row."""
        padded = np.pad(rows, [(0, 0), (0, len(self.coins))])
        return self.keys(padded.ravel(), np.arange(len(rows)) * padded.shape[1])

    def part(self, start: int, stop: int) -> "Tables":
        return Tables(self.coins[:, start:stop], self.weights[:, start:stop])


class LengthBucket(NamedTuple):
    """Passages of similar length, which share one search window size."""

    numbers: np.ndarray
    names: np.ndarray
    lengths: np.ndarray
    max_edits: np.ndarray
    tables: Tables
    sorted_keys: np.ndarray
    key_rows: np.ndarray


class PassageIndex(NamedTuple):
    """The hash tables of all length buckets, and a bitmap of the passages' word bigrams and trigrams."""

    classes: list[LengthBucket]
    known_grams: np.ndarray


def build_index(
    passages: Sequence[np.ndarray], edit_rate: float, recall: float, seed: int
) -> PassageIndex:
    """Index non-empty sequences of word hashes for matching with up to `edit_rate` edits per word."""
    lengths = np.array([len(passage) for passage in passages], np.int64)
    max_edits = np.floor(lengths * edit_rate + 1e-9).astype(np.int64)
    bucket_ids = np.floor(2 * np.log2(lengths)).astype(np.int64)
    buckets = []
    for bucket_id in np.unique(bucket_ids):
        passage_ids = np.flatnonzero(bucket_ids == bucket_id)
        word_hashes = _pad_sequences(
            [passages[passage_id] for passage_id in passage_ids]
        )
        sizes = lengths[passage_ids]
        edits = max_edits[passage_ids]
        tables = _calibrate_tables(
            sizes, edits, recall, create_rng(seed, int(bucket_id))
        )
        keys = tables.row_keys(word_hashes).ravel()
        order = np.argsort(keys)
        key_rows = order % len(word_hashes)
        buckets.append(
            LengthBucket(
                passage_ids, word_hashes, sizes, edits, tables, keys[order], key_rows
            )
        )

    ngram_bitmap = np.zeros(1 << _NGRAM_SLOT_BITS, bool)
    for n in _NGRAM_LENGTHS if passages else ():
        ngram_bitmap[_ngram_slots(np.concatenate(passages), n)] = True
    return PassageIndex(buckets, ngram_bitmap)


def search(
    index: PassageIndex, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matches as arrays of text index, passage index and exact edit distance. Matches may repeat."""
    word_hashes = words.names()
    hit_cumsums = {
        n: lengths_to_offsets(index.known_grams[_ngram_slots(word_hashes, n)])
        for n in _NGRAM_LENGTHS
    }
    for bucket in index.classes:
        window_starts = _find_candidate_starts(bucket, hit_cumsums, len(word_hashes))
        batch_size = max(1, _WALK_BATCH_SIZE // bucket.tables.coins.shape[1])
        for i in range(0, len(window_starts), batch_size):
            candidates = _find_hash_collisions(
                bucket, word_hashes, window_starts[i : i + batch_size]
            )
            for j in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                starts, rows = candidates[:, j : j + _ALIGNMENT_BATCH_SIZE]
                yield _verify_candidates(bucket, words, word_hashes, starts, rows)


def substring_edit_distances(
    passages: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return each row's minimum edit distance between the passage and any substring of the text."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int16)
    costs = np.zeros((len(texts), len(columns)), np.int16)
    distances = np.zeros_like(lengths)
    for prefix_len, word in enumerate(passages.T, start=1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (texts != word[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = prefix_len
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == prefix_len] = costs[lengths == prefix_len].min(axis=1)
    return distances


def _calibrate_tables(
    lengths: np.ndarray, max_edits: np.ndarray, recall: float, rng: np.random.Generator
) -> Tables:
    """Return just enough hash tables to reach `recall` on simulated passages with the maximum edits."""
    # A walk takes two steps per word on average. The first table samples only steps at which no
    # walk can have passed the end of its passage, so an exact copy is guaranteed to collide.
    n_steps = 2 * lengths.min()
    spans = np.where(np.arange(_MAX_TABLES) == 0, lengths.min(), n_steps)
    multipliers, weights = (
        rng.integers(1 << 64, size=(2, n_steps, _MAX_TABLES), dtype=np.uint64) | 1
    )
    is_sampled = np.zeros(multipliers.shape, bool)
    for stratum in range(_SAMPLED_STEPS):
        steps = (stratum + rng.random(_MAX_TABLES)) / _SAMPLED_STEPS * spans
        is_sampled[steps.astype(np.int64), np.arange(_MAX_TABLES)] = True
    tables = Tables(multipliers, weights * is_sampled)

    sampled_rows = rng.integers(len(lengths), size=_CALIBRATION_TRIALS)
    trials = [
        _simulate_edited_passage(lengths[row], max_edits[row], rng)
        for row in sampled_rows
    ]
    originals, edited = map(_pad_sequences, zip(*trials))
    for start in range(0, _MAX_TABLES, _TABLES_PER_TRIAL):
        table_batch = tables.part(start, start + _TABLES_PER_TRIAL)
        missed = np.logical_and.accumulate(
            table_batch.row_keys(originals) != table_batch.row_keys(edited)
        )
        meets_recall = missed.sum(axis=1) <= (1 - recall) * _CALIBRATION_TRIALS
        if meets_recall.any():
            return tables.part(0, start + meets_recall.argmax() + 1)
        originals = originals[missed[-1]]
        edited = edited[missed[-1]]
    raise ValueError(
        f"{_MAX_TABLES} tables do not reach a recall of {recall} at this edit rate"
    )


def _simulate_edited_passage(
    length: int, n_edits: int, rng: np.random.Generator
) -> tuple[list, list]:
    random_words = list(
        rng.integers(1, 1 << 64, size=length + n_edits, dtype=np.uint64)
    )
    original = random_words[:length]
    edited = random_words[:length]
    for word in random_words[length:]:
        position = rng.integers(len(edited))
        edited[position : position + 1] = ([], [word], [word, edited[position]])[
            rng.integers(3)
        ]
    return original, edited


def _find_candidate_starts(
    bucket: LengthBucket, hit_cumsums: dict[int, np.ndarray], n_words: int
) -> np.ndarray:
    """Return the start positions of windows that pass the n-gram count filter.

    The filter has no false negatives, since one edit changes at most n n-grams.
    """
    window_size = (bucket.lengths + bucket.max_edits).max()
    is_candidate = np.ones(n_words, bool)
    for n, cumsum in hit_cumsums.items():
        min_hits = (bucket.lengths - n + 1 - n * bucket.max_edits).min()
        cumsum = np.pad(cumsum, (0, window_size + n), mode="edge")
        is_candidate &= (
            cumsum[max(window_size - n + 1, 0) :][:n_words] - cumsum[:n_words]
            >= min_hits
        )
    return np.flatnonzero(is_candidate)


def _find_hash_collisions(
    bucket: LengthBucket, word_hashes: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the distinct (window start, passage row) pairs that collide in any table, as a 2 x N array."""
    keys = bucket.tables.keys(word_hashes, starts).ravel()
    left, right = (
        np.searchsorted(bucket.sorted_keys, keys, side) for side in ("left", "right")
    )
    rows = bucket.key_rows[concat_ranges(left, right - left)]
    window_starts = np.repeat(np.resize(starts, len(keys)), right - left)
    n_passages = len(bucket.names)
    return np.array(np.divmod(np.unique(window_starts * n_passages + rows), n_passages))


def _verify_candidates(
    bucket: LengthBucket,
    words: TokenizedTexts,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    margin = bucket.max_edits.max()
    text_ids = words.text_at(starts)
    positions = starts[:, None] + np.arange(-margin, bucket.names.shape[1] + 2 * margin)
    in_bounds = (positions >= words.bounds[text_ids, None]) & (
        positions < words.bounds[text_ids + 1, None]
    )
    windows = word_hashes.take(positions, mode="clip") * in_bounds
    distances = substring_edit_distances(
        bucket.names[rows], bucket.lengths[rows], windows
    )
    is_match = distances <= bucket.max_edits[rows]
    return text_ids[is_match], bucket.numbers[rows[is_match]], distances[is_match]


def _ngram_slots(word_hashes: np.ndarray, n: int) -> np.ndarray:
    return (hash_windows(word_hashes, n) >> np.uint64(64 - _NGRAM_SLOT_BITS)).view(
        np.int64
    )


def _pad_sequences(sequences: Sequence[Sequence[int]]) -> np.ndarray:
    padded = np.zeros((len(sequences), max(map(len, sequences))), np.uint64)
    for row, sequence in zip(padded, sequences):
        row[: len(sequence)] = sequence
    return padded
