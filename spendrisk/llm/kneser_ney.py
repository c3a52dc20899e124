"""Interpolated Kneser-Ney character models, counted with Spark and stored in sorted hash arrays.

A model predicts each lowercased letter of a word, and the end of the word, from the preceding
characters of that word. Digits, punctuation and whitespace act only as word boundaries. Because a
context never crosses a word boundary, each distinct word in a block is processed once and weighted
by its frequency.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.llm.blocks import (
    Columns,
    iter_blocks,
    lengths_to_offsets,
    map_partitions,
    segment_sums,
)
from spendrisk.llm.words import combine_hashes, find_sorted, split_words
from spendrisk.llm.workspace import TempWorkspace, filter_most_frequent
from spendrisk.operators.joins import join_lookup

ORDER = 4
DISCOUNT = 0.75
MAX_NGRAMS = 1_000_000

_SPACE = ord(" ")
_UNSEEN_CHAR_PROBABILITY = 1 / 0x110000

# Sorted hashes and their values.
HashArray = tuple[np.ndarray, np.ndarray]
# One entry per n-gram length, starting at 1: the discounted probability of each n-gram and the
# backoff weight of each context.
Model = list[tuple[HashArray, HashArray]]


class _Ngrams(NamedTuple):
    """Dictionary-encoded n-grams, stored as rows of code points.

    The n-grams of word i are `distinct[codes[bounds[i]:bounds[i+1]]]`.
    """

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values[self.codes], self.bounds)


def count_ngrams(labelled_docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Aggregate `(lang, fold, text)` into `(lang, fold, gram, count)`; only `text` may be null."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            for lang, fold in set(
                zip(block["lang"].to_pylist(), block["fold"].to_pylist())
            ):
                mask = pc.and_(
                    pc.equal(block["lang"], lang), pc.equal(block["fold"], fold)
                )
                words = split_words(block["text"].filter(mask))
                ngrams = _extract_ngrams(words.distinct, order)
                weights = np.repeat(np.bincount(words.codes), np.diff(ngrams.bounds))
                counts = np.bincount(ngrams.codes, weights)
                labels = pa.repeat(lang, len(counts)), pa.repeat(fold, len(counts))
                yield *labels, ngrams.distinct.view(f"<U{order}").ravel(), counts

    partial_counts = map_partitions(
        labelled_docs,
        count_partition,
        "lang string, fold int, gram string, count bigint",
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def fit_ngram_models(
    counts: DataFrame, order: int, max_ngrams: int, workspace: TempWorkspace
) -> dict[str, Model]:
    """Fit one model per language and return them sorted by language name.

    Highest-order n-grams use raw counts and lower orders use continuation counts (the number of
    distinct preceding characters). If there are more than `max_ngrams`, those that are rarest
    within their language are pruned and their probability mass backs off to the shorter context,
    which keeps the models small enough to broadcast.
    """
    suffixes = (
        counts.selectExpr(
            "lang", "count", "gram", f"explode(sequence(2, {order})) AS n"
        )
        .groupBy("lang", F.expr("right(gram, n) AS gram"))
        .agg(F.sum("count").alias("count"))
    )
    highest_order = suffixes.filter(F.length("gram") == order).withColumn(
        "weight", F.col("count")
    )
    lower_orders = suffixes.groupBy("lang", F.expr("substr(gram, 2) AS gram")).agg(
        F.sum("count").alias("count"), F.count("*").alias("weight")
    )
    # Window partitions are bounded: a context has at most one n-gram per distinct character.
    context_window = Window.partitionBy("lang", F.expr("left(gram, length(gram) - 1)"))
    discounted_prob = (F.col("weight") - DISCOUNT) / F.sum("weight").over(
        context_window
    )
    lang_totals = workspace.store(
        counts.groupBy("lang").agg(F.sum("count").alias("size"))
    )
    ngram_probs = highest_order.unionByName(lower_orders).withColumn(
        "share", discounted_prob
    )
    ngrams = join_lookup(
        ngram_probs, lang_totals, ["lang"], "inner", lang_totals.count()
    )
    ngram_table = workspace.store(
        ngrams.selectExpr("lang", "gram", "share", "count / size AS count")
    )

    top_ngrams = filter_most_frequent(ngram_table, max_ngrams).toArrow()
    lengths = pc.utf8_length(top_ngrams["gram"])
    return {
        lang: [
            _estimate_level(
                top_ngrams.filter(
                    pc.and_(pc.equal(top_ngrams["lang"], lang), pc.equal(lengths, n))
                ),
                n,
            )
            for n in range(1, order + 1)
        ]
        for lang in sorted(pc.unique(top_ngrams["lang"]).to_pylist())
    }


def ngram_probabilities(model: Model, ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each row's last code point, given the preceding ones."""
    probs = np.full(len(ngrams), _UNSEEN_CHAR_PROBABILITY)
    for n, (discounted_probs, backoff_weights) in enumerate(model, start=1):
        level_probs = _lookup(discounted_probs, _hash_rows(ngrams[:, -n:]), 0)
        probs = (
            level_probs
            + _lookup(backoff_weights, _hash_rows(ngrams[:, -n:-1]), 1) * probs
        )
    return probs


def compute_text_bits(
    models: list[Model], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log2 likelihood per model and text, and each text's prediction count.

    A text with no letters has a prediction count of zero.
    """
    words = split_words(texts)
    ngrams = _extract_ngrams(words.distinct, order)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(ngrams.word_sums(values)[words.codes], words.bounds)

    is_letter = np.strings.isalpha(ngrams.distinct[:, -1].copy().view("<U1"))
    n_predictions = sum_per_text(np.ones(len(is_letter), np.int8)) * (
        sum_per_text(is_letter) > 0
    )
    bits = [
        sum_per_text(-np.log2(ngram_probabilities(model, ngrams.distinct)))
        for model in models
    ]
    return np.reshape(bits, (len(models), len(texts))), n_predictions


def _extract_ngrams(words: pa.StringArray, order: int) -> _Ngrams:
    padded_text = (
        " " * (order - 1) + " ".join(words.to_numpy(zero_copy_only=False)) + " "
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    char_map = np.zeros(code_points.max() + 1, "<u4")
    for code_point in np.flatnonzero(np.bincount(code_points)):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
        )
    code_points = char_map[code_points]

    is_space = code_points == _SPACE
    ngram_starts = np.flatnonzero(~(is_space[order - 1 :] & is_space[order - 2 : -1]))
    rows = np.stack([code_points[ngram_starts + shift] for shift in range(order)]).T
    for column in reversed(range(order - 2)):
        rows[rows[:, column + 1] == _SPACE, column] = _SPACE

    encoded = pc.dictionary_encode(_hash_rows(rows))
    codes = encoded.indices.to_numpy()
    distinct_idx = np.empty(len(encoded.dictionary), np.int64)
    distinct_idx[codes] = np.arange(len(codes))
    offsets = np.searchsorted(
        ngram_starts, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    )
    return _Ngrams(np.ascontiguousarray(rows[distinct_idx]), codes, offsets)


def _estimate_level(ngrams: pa.Table, n: int) -> tuple[HashArray, HashArray]:
    rows = np.array(ngrams["gram"].to_pylist(), f"<U{n}").view("<u4").reshape(-1, n)
    hashes = _hash_rows(rows)
    sort_idx = np.argsort(hashes)
    discounted_probs = ngrams["share"].to_numpy()[sort_idx]
    context_hashes, context_idx = np.unique(
        _hash_rows(rows[sort_idx, :-1]), return_inverse=True
    )
    return (hashes[sort_idx], discounted_probs), (
        context_hashes,
        1 - np.bincount(context_idx, discounted_probs),
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes = combine_hashes(hashes, column)
    return hashes


def _lookup(hash_array: HashArray, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = hash_array
    return np.append(values, default)[find_sorted(hashes, keys)]
