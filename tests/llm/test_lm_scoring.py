"""Tests for the attention model's math, and for document scores against reference token counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendrisk.llm import attention_pass, lm_scoring, queries
from spendrisk.llm.attention import AttentionModel
from spendrisk.llm.attention_pass import Architecture
from spendrisk.llm.blocks import map_groups
from spendrisk.llm.lm_scoring import TrainingConfig, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    split_words,
)

VOCAB_SIZE = 12
ARCHITECTURE = Architecture(
    context=6, overlap=2, width=8, hidden=16, n_classes=25, n_embedded=VOCAB_SIZE
)


@pytest.fixture
def model() -> AttentionModel:
    return AttentionModel.from_counts(
        ARCHITECTURE, np.full(VOCAB_SIZE + 1, 9), np.arange(VOCAB_SIZE) % 2 == 0
    )


def random_parameters(model: AttentionModel) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(0, 0.4, model.initial_parameters(rng).shape)


def reference_counts(rows: list[tuple]) -> list[tuple]:
    """Return the expected token counts and base score for each `(doc_id, text, held_out)` row."""
    tokens = [[*split_words(text, lower=True), None] for _, text, _ in rows]
    counts = Counter(
        token
        for row, doc_tokens in zip(rows, tokens)
        if not row[2]
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    in_vocab_counts = [
        sum(token in counts for token in doc_tokens) for doc_tokens in tokens
    ]
    base_scores = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    total = counts.total()
    return [
        (r[0], r[2], len(t), k, total, b)
        for r, t, k, b in zip(rows, tokens, in_vocab_counts, base_scores)
    ]


def assert_counts_match_reference(
    actual_rows: list[tuple], input_rows: list[tuple]
) -> None:
    for actual, expected in zip(
        sort_rows(actual_rows), sort_rows(reference_counts(input_rows)), strict=True
    ):
        assert actual[:6] == (*expected[:5], pytest.approx(expected[5], rel=1e-9))


@pytest.mark.parametrize("n_classes", [3, 7, 25])
def test_next_subword_probabilities_sum_to_one(n_classes):
    architecture = Architecture(context=6, overlap=2, n_classes=n_classes, n_embedded=4)
    model = AttentionModel.from_counts(
        architecture, np.arange(VOCAB_SIZE + 1), np.arange(VOCAB_SIZE) < 5
    )
    windows = np.array(
        [[3, 1, 4, 1, 5, 9, last_id] for last_id in range(VOCAB_SIZE + 1)]
    )
    log_probs = model.log10_probabilities(
        model.weights(random_parameters(model)), model.mask(), windows
    )
    assert (10 ** log_probs[:, -1]).sum() == pytest.approx(1)


def test_attention_is_causal(model):
    windows = np.array(
        [[3, 1, 4, 1, 5, 9, 2], [3, 1, 4, 1, 5, 0, 2], [8, 1, 4, 1, 5, 9, 2]]
    )
    log_probs = model.log10_probabilities(
        model.weights(random_parameters(model)), model.mask(), windows
    )
    np.testing.assert_allclose(log_probs[0, :2], log_probs[1, :2], rtol=1e-12)
    assert (log_probs[0] != log_probs[2]).all()


def test_overlapping_windows_target_each_subword_once(model):
    sequences = [list(range(n)) for n in (0, 1, 3, 4, 5, 12)]
    offsets = np.cumsum([0, *map(len, sequences)])
    windows, window_offsets = model.windows(np.array(sum(sequences, [])), offsets)
    for sequence, doc_windows in zip(
        sequences, np.split(windows, window_offsets[1:-1])
    ):
        targets = doc_windows[:, ARCHITECTURE.overlap + 1 :].ravel()
        assert targets[targets <= model.end_id].tolist() == [*sequence, model.end_id]
        assert (
            doc_windows[1:, : ARCHITECTURE.overlap + 1]
            == doc_windows[:-1, -ARCHITECTURE.overlap - 1 :]
        ).all()


def test_gradient_matches_finite_differences(model):
    ids = np.random.default_rng(1).integers(VOCAB_SIZE, size=14)
    offsets = np.array([0, 9, 14])
    parameters = random_parameters(model)
    gradient, (windows, _) = np.zeros_like(parameters), model.windows(ids, offsets)
    model.differentiate(
        model.weights(parameters), model.mask(), windows, model.weights(gradient)
    )

    def loss(delta: np.ndarray) -> float:
        return -math.log(10) * model.score(parameters + delta, ids, offsets).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def reference_score(
    model: AttentionModel, parameters: np.ndarray, ids: np.ndarray
) -> float:
    """Return the log10 probability of the last subword in the window prefix `ids`."""
    weights = model.weights(parameters)
    position = len(ids) - 2
    embeddings = weights.embedding[model.input_of[ids[:-1]]]
    bias = weights.position_bias[position - model.shape.overlap, : len(embeddings)]
    attention = np.exp(embeddings @ (embeddings[-1] @ weights.query) + bias)
    context = attention @ embeddings / attention.sum()
    hidden = np.maximum(
        weights.from_current @ embeddings[-1] + weights.from_context @ context, 0
    )
    exp_logits = np.exp(hidden @ weights.output)
    class_ratio = exp_logits[model.class_of[ids[-1]]] / (model.class_prior @ exp_logits)
    return model.log10_unigram[ids[-1]] + math.log10(class_ratio)


@pytest.mark.parametrize(
    ("power", "units"), [(np.exp, 1.0), (np.exp2, 1 / math.log(2))]
)
def test_batched_score_matches_per_subword_reference(model, monkeypatch, power, units):
    monkeypatch.setattr(attention_pass, "_POWER", power)
    monkeypatch.setattr(attention_pass, "_UNITS_PER_NAT", units)
    ids = np.random.default_rng(3).integers(VOCAB_SIZE, size=830)
    offsets = np.array([0, 830])
    parameters, (windows, _) = random_parameters(model), model.windows(ids, offsets)
    prefixes = [
        row[:n]
        for row in windows
        for n in range(ARCHITECTURE.overlap + 2, ARCHITECTURE.context + 2)
    ]
    valid_prefixes = [prefix for prefix in prefixes if prefix[-1] <= model.end_id]
    expected = sum(
        reference_score(model, parameters, prefix) for prefix in valid_prefixes
    )
    assert model.score(parameters, ids, offsets) == pytest.approx([expected], rel=1e-9)


@pytest.mark.filterwarnings("error")
def test_scoring_and_training_stay_finite_with_extreme_logits(model):
    ids = np.random.default_rng(4).integers(VOCAB_SIZE, size=500)
    offsets = np.array([0, 500])
    parameters = (20 * random_parameters(model)).astype(np.float32)
    assert np.isfinite(model.score(parameters, ids, offsets)).all()
    assert np.isfinite(
        model.train(parameters, model.windows(ids, offsets)[0], 0.03)
    ).all()


def test_training_learns_pattern_that_requires_attention(model):
    rng = np.random.default_rng(2)
    # Each subword repeats the one two positions back, so the previous subword is not predictive.
    ids = np.tile(rng.integers(VOCAB_SIZE, size=(8000, 2)), 10).ravel()
    offsets = np.arange(0, len(ids) + 1, 20)
    trained = model.train(
        model.initial_parameters(rng), model.windows(ids, offsets)[0][600:], 0.03
    )
    assert model.score(
        trained, ids[:2000], offsets[:101]
    ).mean() > -0.5 * 20 * math.log10(VOCAB_SIZE)


def test_edge_case_counts_match_reference_and_scores_ignore_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The cat sat",
        "the CAT the end",
        "x" * 50_000,
        "ab cd " * 20_000,
    ]
    rows = [(i, text, i % 3 == 0) for i, text in enumerate(texts * 2)]
    rows += [(None, "no id", False), rows[8], (8, "same id, other text here", False)]
    docs_df = create_documents_df(spark, [row[:2] for row in rows])
    held_out = F.col("doc_id") % 3 == 0
    config = TrainingConfig(shard_tokens=40_000, growth=2)
    actual = score_documents(docs_df, held_out, training=config, head_words=3).collect()
    assert_counts_match_reference(actual, rows)
    assert all(-math.inf < row.score < 0 for row in actual)
    repartitioned = score_documents(
        docs_df.repartition(3), held_out, training=config
    ).collect()
    scores = [sorted(row.score for row in result) for result in (actual, repartitioned)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_duplicate_rows_are_all_scored_without_shard_skew(spark, monkeypatch):
    shard_sizes = []

    def spy_map_groups(shards_df, keys, *args):
        shard_sizes.extend(
            row["count"] for row in shards_df.groupBy(*keys).count().collect()
        )
        return map_groups(shards_df, keys, *args)

    monkeypatch.setattr(lm_scoring, "map_groups", spy_map_groups)
    rows = [(None, "the same page", False)] * 500 + [
        (i, f"page {i}", False) for i in range(20)
    ]
    actual = score_documents(
        create_documents_df(spark, [row[:2] for row in rows]), F.lit(False)
    ).collect()
    assert_counts_match_reference(actual, rows)
    assert shard_sizes == [21]


def test_model_is_uniform_without_training_rows(spark):
    assert score_documents(create_documents_df(spark, []), F.lit(False)).collect() == []
    [row] = score_documents(
        create_documents_df(spark, [(1, "a cat")]), F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0)
    assert row.score == pytest.approx(-row.n_subwords * math.log10(50_257), rel=1e-5)


def test_lm_scores_report_generalises_to_held_out_documents(spark, medium_dir):
    scores_df = queries.lm_scores(spark, medium_dir)
    docs = queries.read_corpus(spark, medium_dir).collect()
    rows = [
        (d.doc_id, d.text, zlib.crc32(str(d.doc_id).encode()) % 5 == 1) for d in docs
    ]
    assert_counts_match_reference(scores_df.collect(), rows)
    mean_log_probs = dict(
        scores_df.groupBy("held_out")
        .agg(F.expr("sum(score) / sum(n_subwords)"))
        .collect()
    )
    # A unigram baseline scores about -2.45 per subword.
    assert mean_log_probs[True] > -2.15 and mean_log_probs[True] == pytest.approx(
        mean_log_probs[False], abs=0.05
    )
