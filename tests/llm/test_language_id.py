"""Tests for Kneser-Ney smoothing and language identification accuracy on held-out documents."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from spendrisk.llm import kneser_ney, queries
from spendrisk.llm.language_id import LanguageIdentifier, fit_language_identifier
from tests.llm.corpus import create_documents_df


def extract_char_ngrams(text: str, order: int) -> list[str]:
    padded_words = [
        " " * (order - 1) + word + " "
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    return [
        word[i : i + order]
        for word in padded_words
        for i in range(len(word) - order + 1)
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark, medium_dir) -> LanguageIdentifier:
    return fit_language_identifier(queries.read_corpus(spark, medium_dir))


@pytest.mark.parametrize("order", [2, 4])
def test_text_bits_match_reference_formula(spark, order):
    training_texts = [
        "The cat sat; the CAT ate 3 rats.",
        "Then that été ended",
        "Then that été ended",
    ]
    rows = [(1, text, "x") for text in [*training_texts, None, ""]] + [
        (2, "unlabelled", None)
    ]
    model = fit_language_identifier(create_documents_df(spark, rows), order).models["x"]
    texts = ["the rat", "Zebra-cat 42 ÉTÉ", "a"]
    bits, lengths = kneser_ney.compute_text_bits([model], pa.array(texts), order)

    counts = Counter(extract_char_ngrams(" ".join(training_texts), order))
    ngrams_per_text = [extract_char_ngrams(text, order) for text in texts]
    expected = [
        sum(-math.log2(reference_probability(counts, ngram)) for ngram in ngrams)
        for ngrams in ngrams_per_text
    ]
    assert bits[0].tolist() == pytest.approx(expected)
    assert lengths.tolist() == [len(ngrams) for ngrams in ngrams_per_text]


def test_held_out_predictions_have_high_accuracy_and_low_rejection_rate(
    spark, medium_dir
):
    labels = queries.read_corpus(spark, medium_dir).select("doc_id", "lang")
    predictions = (
        queries.language_predictions(spark, medium_dir)
        .join(labels, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == labels.count() and predictions.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert held_out.rejected.mean() <= 0.005


def test_pruned_model_remains_accurate(spark, small_dir):
    docs = queries.read_corpus(spark, small_dir)
    pruned_identifier = fit_language_identifier(docs, max_ngrams=2000)
    assert (
        sum(
            len(ngram_probs[0])
            for model in pruned_identifier.models.values()
            for ngram_probs, _ in model
        )
        <= 2000
    )
    assert (
        pruned_identifier.identify(docs)
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )


def test_rejects_unknown_languages_and_marks_non_alphabetic_text_undetermined(
    spark, identifier
):
    # Synthetic sentences in languages absent from the training corpus.
    unknown_language_texts = [
        "Собака бежит по зелёному полю",
        "Kylmä tuuli käy järvellä",
        "qzxj vvkw pfft",
    ]
    non_alphabetic_texts = [None, "", " \n", "12 + 3 😀", "́"]
    docs = create_documents_df(
        spark,
        enumerate(
            [
                *unknown_language_texts,
                *non_alphabetic_texts,
                "the and of that " * 200_000,
            ]
        ),
    )
    predictions = identifier.identify(docs).drop("text").orderBy("doc_id").collect()
    assert all(
        row.rejected and row.lang_pred in identifier.models for row in predictions[:3]
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in predictions[3:-1]} == {
        ("und", 0, True)
    }
    assert (predictions[-1].lang_pred, predictions[-1].rejected) == ("en", False)
    accepted_df = identifier.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert accepted_df.select("doc_id", "score").collect() == [(8, "extra")]


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, [(None, "some text")])
    assert fit_language_identifier(docs).identify(docs).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
