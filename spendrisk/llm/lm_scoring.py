"""Score documents with a self-attention model trained on the corpus and with a unigram baseline.

Both models see the ASCII-lowercased words of a text followed by an end-of-text token. Each distinct
word is counted and tokenised into subwords once. Training runs for one epoch, in rounds of
increasing size: within a round, shards are trained in parallel from the same parameters and the
results are averaged.
"""

import base64
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.attention import AttentionModel
from spendrisk.llm.attention_pass import Architecture
from spendrisk.llm.blocks import (
    Columns,
    iter_blocks,
    lengths_to_offsets,
    list_offsets,
    map_blocks,
    map_groups,
    map_partitions,
    segment_sums,
)
from spendrisk.llm.documents import with_row_key
from spendrisk.llm.vocabularies import read_vocabulary
from spendrisk.llm.word_table import MAX_BROADCAST_WORDS, map_word_entries
from spendrisk.llm.words import split_words
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.vectors import create_rng

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The published pre-tokenisation regex for byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer words are encoded in chunks of this many characters.
_MAX_MERGE_CHARS = 1000
# Parameters are summed as fixed-point integers so that their mean does not depend on task order.
_FIXED_POINT_SCALE = 1 << 24
_BLOCKS_PER_COUNT_BATCH = 16
_DOC_STATS_SCHEMA = """row_hash bigint, doc_id bigint, trains boolean, n_tokens bigint, n_known bigint,
    base_score double, n_subwords bigint"""


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for sharded training.

    Each shard holds about `shard_tokens` subwords, and each round multiplies the total number of
    shards processed by `growth`.
    """

    shard_tokens: int = 2_000_000
    growth: int = 8
    learning_rate: float = 0.03
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shard_tokens < 1 or self.growth < 2:
            raise ValueError("shards need tokens, and the growth must be at least 2")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    ranks_path: str | None = None,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    head_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score the full `text` of every row, training on the rows where `held_out` is false or null.

    Each output row has `doc_id`, `held_out`, `n_tokens` (words plus the end-of-text token),
    `n_known` (how many of those occur in the training set), `train_tokens` (the training set size)
    and two log10 probabilities: `base_score` from unigram counts with add-0.5 smoothing, and the
    attention model's `score` over `n_subwords` subwords.

    A null text is treated as empty and has only the end-of-text token. Rows with a null or
    duplicate id are handled like any other, but the attention model's training rows are
    deduplicated by id and text. With no training rows the model is uniform. Extra columns are
    ignored.
    """
    spark = docs.sparkSession
    ranks = _read_ranks(ranks_path)
    id_dtype = np.min_scalar_type(len(ranks))
    texts = with_row_key(docs, (~held_out.eqNullSafe(True)).alias("trains"))
    n_train_docs = docs.filter(~held_out.eqNullSafe(True)).count()

    with TempWorkspace(spark) as workspace:
        word_table = workspace.store(_with_subwords(_count_words(texts), ranks))
        n_train_words, vocab_size = word_table.selectExpr(
            "coalesce(sum(entry.trained), 0)", "count_if(entry.trained > 0)"
        ).first()
        n_train_tokens = n_train_words + n_train_docs
        smoothed_total = n_train_tokens + 0.5 * (vocab_size + (n_train_docs > 0) + 1)

        def encode_block(
            block: pa.RecordBatch, entries: pa.StructArray, offsets: np.ndarray
        ) -> Columns:
            train_counts = entries.field("trained").to_numpy()
            subword_ids = entries.field("ids")
            unigram_scores = segment_sums(
                np.log10((train_counts + 0.5) / smoothed_total), offsets
            )
            id_offsets = list_offsets(subword_ids)[offsets]
            ids_per_doc = np.split(
                subword_ids.flatten().to_numpy().astype(id_dtype), id_offsets[1:-1]
            )
            return (
                *block.select(["row_hash", "doc_id", "trains"]).columns,
                np.diff(offsets) + 1,
                segment_sums(train_counts > 0, offsets) + (n_train_docs > 0),
                unigram_scores + math.log10((n_train_docs + 0.5) / smoothed_total),
                np.diff(id_offsets) + 1,
                [ids.tobytes() for ids in ids_per_doc],
            )

        options = {"head_words": head_words, "lower_case": True, "save_disk": False}
        encoded_docs = workspace.store(
            map_word_entries(
                texts,
                word_table,
                encode_block,
                f"{_DOC_STATS_SCHEMA}, ids binary",
                workspace,
                **options,
            )
        )
        is_word_start = np.array(
            [token.startswith(b" ") for token in sorted(ranks, key=ranks.get)]
        )
        subword_counts = np.append(
            _count_subwords(word_table, len(ranks)), n_train_docs
        )
        model = AttentionModel.from_counts(architecture, subword_counts, is_word_start)
        parameters = _train_attention_model(
            _deduplicate_training_rows(encoded_docs, workspace),
            model,
            training,
            id_dtype,
        )

        def score_block(block: pa.RecordBatch) -> Columns:
            scores = model.score(parameters, *_unpack_token_ids(block["ids"], id_dtype))
            return *block.drop_columns("ids").columns, scores

        scored_docs = persist_for_session(
            map_blocks(
                encoded_docs,
                score_block,
                f"{_DOC_STATS_SCHEMA}, score double",
                by="ids",
            )
        )

    return scored_docs.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        f"{n_train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _read_ranks(path: str | None) -> dict[bytes, int]:
    lines = map(str.split, read_vocabulary(path, DEFAULT_RANKS).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each distinct `word` over all texts (`count`) and over training texts (`trained`)."""

    def count_block(block: pa.RecordBatch) -> pa.Table:
        words = split_words(pc.ascii_lower(block["text"]))
        is_train = np.repeat(
            block["trains"].to_numpy(zero_copy_only=False), words.lengths
        )
        counts = np.bincount(words.codes), np.bincount(words.codes, is_train).astype(
            np.int64
        )
        return pa.table([words.distinct, *counts], ["word", "count", "trained"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for tables in batched(
            map(count_block, iter_blocks(batches)), _BLOCKS_PER_COUNT_BATCH
        ):
            by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
            sums = by_word.aggregate([("count", "sum"), ("trained", "sum")])
            yield from (batch.columns for batch in sums.to_batches())

    partial_counts = map_partitions(
        texts, count_partition, "word string, count bigint, trained bigint"
    )
    by_word = partial_counts.repartition("word").groupBy("word")
    return by_word.agg(*(F.sum(name).alias(name) for name in ("count", "trained")))


def _with_subwords(word_counts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        encoding = None
        for batch in batches:
            encoding = encoding or tiktoken.Encoding(
                "subwords",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            yield *batch.columns, [
                _encode_word(encoding, f" {word}") for word in batch["word"].tolist()
            ]

    encoded_words = map_partitions(
        word_counts,
        encode_partition,
        "word string, count bigint, trained bigint, ids array<int>",
    )
    return encoded_words.select(
        "word", "count", F.struct("trained", "ids").alias("entry")
    )


def _encode_word(encoding: tiktoken.Encoding, word: str) -> list[int]:
    ids = encoding.encode_ordinary(word[:_MAX_MERGE_CHARS])
    for start in range(_MAX_MERGE_CHARS, len(word), _MAX_MERGE_CHARS):
        ids += encoding.encode_ordinary(word[start : start + _MAX_MERGE_CHARS])
    return ids


def _count_subwords(word_table: DataFrame, vocab_size: int) -> np.ndarray:
    occurrences = word_table.selectExpr("explode(entry.ids) AS id", "entry.trained")
    ids, totals = occurrences.groupBy("id").sum("trained").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _unpack_token_ids(
    packed_ids: pa.BinaryArray, id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    buffers = packed_ids.to_pylist()
    offsets = (
        lengths_to_offsets([len(buffer) for buffer in buffers]) // id_dtype.itemsize
    )
    return np.frombuffer(b"".join(buffers), id_dtype), offsets


def _deduplicate_training_rows(
    encoded_docs: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Return the distinct training rows; duplicates would hash to one shard and cause skew."""
    train_rows = encoded_docs.filter("trains").select("row_hash", "n_subwords", "ids")
    has_duplicates = (
        not train_rows.groupBy("row_hash").count().filter("count > 1").isEmpty()
    )
    return workspace.store(train_rows.distinct()) if has_duplicates else train_rows


def _train_attention_model(
    encoded_docs: DataFrame,
    model: AttentionModel,
    training: TrainingConfig,
    id_dtype: np.dtype,
) -> np.ndarray:
    """Train the model and return its parameters.

    Sharding and ordering are hash-based, so neither partitioning nor task retries affect the result.
    """
    n_shards = math.ceil(
        (encoded_docs.agg(F.sum("n_subwords")).first()[0] or 0) / training.shard_tokens
    )
    sharded_docs = encoded_docs.select(
        F.pmod("row_hash", max(n_shards, 1)).alias("shard"), "row_hash", "ids"
    )

    def train_round(start_params: np.ndarray, shards: DataFrame) -> np.ndarray:
        def train_shard(shard: pa.RecordBatch) -> Columns:
            windows, _ = model.windows(
                *_unpack_token_ids(shard.sort_by("row_hash")["ids"], id_dtype)
            )
            shuffle_idx = create_rng(
                training.seed, shard["shard"][0].as_py()
            ).permutation(len(windows))
            trained_params = model.train(
                start_params, windows[shuffle_idx], training.learning_rate
            )
            return np.arange(len(start_params)), np.rint(
                trained_params * _FIXED_POINT_SCALE
            ).astype(np.int64)

        by_parameter = map_groups(
            shards, ["shard"], train_shard, "cell int, value bigint"
        ).groupBy("cell")
        means = (
            by_parameter.agg((F.sum("value") / F.count("*")).alias("mean"))
            .toArrow()
            .sort_by("cell")
        )
        return (
            (means["mean"].to_numpy() / _FIXED_POINT_SCALE).astype(np.float32)
            if len(means)
            else start_params
        )

    parameters = model.initial_parameters(create_rng(training.seed))
    start_shard = 0
    while start_shard < n_shards:
        end_shard = max(1, start_shard * training.growth)
        parameters = train_round(
            parameters,
            sharded_docs.filter(F.col("shard").between(start_shard, end_shard - 1)),
        )
        start_shard = end_shard
    return parameters
