"""Tests for recompression, and for substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendrisk.llm import queries
from spendrisk.llm.recompression import window_symbols
from spendrisk.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    random_words,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows

TOKEN_HASHES = np.random.default_rng(0).integers(1 << 64, size=100_000, dtype=np.uint64)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in get_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        starts = sorted(i for i in removed_positions if i - 1 not in removed_positions)
        ends = sorted(
            i + 1 for i in removed_positions if i + 1 not in removed_positions
        )
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                list(zip(starts, ends)),
                deduped_text,
            )
        )
    return result


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 60),
    st.sampled_from([1, 2, 3, 50]),
    st.integers(1, 60),
    st.integers(0),
)
def test_window_symbol_is_independent_of_surrounding_tokens(
    width, alphabet_size, period, seed
):
    rng = np.random.default_rng(seed)
    alphabet = rng.choice(TOKEN_HASHES, alphabet_size)
    window = np.resize(rng.choice(alphabet, period), width)
    prefix, suffix = (rng.choice(alphabet, rng.integers(40)) for _ in range(2))
    symbols = window_symbols(np.concatenate([prefix, window, window, suffix]), width)
    assert (
        symbols[len(prefix)]
        == symbols[len(prefix) + width]
        == window_symbols(window, width)[0]
    )


def test_most_adjacent_windows_share_a_symbol():
    assert len(np.unique(window_symbols(TOKEN_HASHES, 50))) < len(TOKEN_HASHES) / 8


@pytest.mark.parametrize("window", [1, 7, 50])
def test_dedup_matches_brute_force_on_edge_case_and_repetitive_texts(spark, window):
    rng = random.Random(window)
    base = random_words(rng, 400)
    texts = [
        base,
        base,
        base[100:149],
        base[100:150],
        base[:60] * 3,
        apply_random_edits(rng, base, 5),
    ]
    texts += [
        random_words(rng, 30) + base[i : i + 70] + random_words(rng, 9)
        for i in range(9)
    ]
    texts += [random_words(rng, 300, vocab_size) for vocab_size in (1, 1, 2, 2, 3)]
    texts += [["ha", "ho"] * n for n in (20, 30, 200)] + [random_words(rng, 60) * 2]
    rows = list(
        enumerate(
            [*map(" \n".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-3
        )
    )
    rows += [
        (None, " ".join(base)),
        rows[1],
        (0, " ".join(base[200:])),
        (2**63 - 1, rows[0][1]),
    ]

    actual = remove_duplicate_substrings(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.removed], row.text) for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


def test_detects_duplicate_at_end_of_very_long_document(spark):
    words = random_words(random.Random(1), 500_000)
    docs_df = create_documents_df(
        spark, [(1, " ".join(words[-50:])), (2, " ".join(words))]
    )
    assert dict(
        remove_duplicate_substrings(docs_df).select("doc_id", "n_removed").collect()
    ) == {1: 0, 2: 50}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_substring_dedup_report_matches_reference_sql(spark, medium_dir):
    actual = queries.substring_dedup(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("words_left_after_repeats", medium_dir))
