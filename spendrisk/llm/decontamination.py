"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. In scripts written
without spaces, each character is treated as a word.
"""

import logging
import math
import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm import cgk
from spendrisk.llm.blocks import Columns, concat_columns, map_blocks
from spendrisk.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    with_row_key,
    left_join_on_row_key,
    anti_join_on_row_key,
)
from spendrisk.llm.words import TokenizedTexts, split_words
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import maybe_broadcast

log = logging.getLogger(__name__)

MAX_INDEX_CHARS = 5_000_000

_ASCII_SEPARATORS = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_UNICODE_BOUNDARY_PATTERN = (
    r"[^\x00-\x7f\pL\pM\pN]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Match criteria: a document must contain a passage with at most `edit_rate` edits per word.

    Exact copies are always found, and copies with the maximum number of word edits are found with
    probability `recall`. Each item is one passage, or is split evenly into several if it exceeds
    `max_words`. Each line with at least `min_line_words` is also a passage, since a question may
    leak without its answer. Items shorter than `min_words` would produce false positives in any
    corpus, so they are skipped and their count is logged as a warning.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 6
    min_line_words: int = 13
    max_words: int = 63
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 1 and 0 < self.recall <= 1):
            raise ValueError("edit_rate must lie in [0, 1) and recall in (0, 1]")
        if min(self.min_words, self.min_line_words, self.max_words) < 1:
            raise ValueError("a passage needs at least one word")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_characters: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return each matching pair of document and benchmark item, with its minimum `edit_distance`.

    `benchmark` has the columns `(item_id, text)`. Documents are not shuffled: each pass broadcasts
    an index of about `index_characters` of the benchmark, so a larger benchmark takes several
    passes. Null texts are treated as empty. Items that share an id, including a null id, are
    reported as one. Other columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items, keyed_docs = items.filter("text IS NOT NULL").distinct(), with_row_key(docs)
    n_characters = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_passes = math.ceil(n_characters / index_characters)
    shards = (
        items.filter(F.pmod(F.xxhash64("*"), n_passes) == n) for n in range(n_passes)
    )
    with TempWorkspace(docs.sparkSession) as workspace:
        matches = [
            workspace.store(_find_matches(keyed_docs, shard.collect(), rule))
            for shard in shards
        ]
        grouped_matches = reduce(DataFrame.union, matches).groupBy(*ROW_KEY, "item_id")
        return persist_for_session(
            grouped_matches.agg(F.min("edit_distance").alias("edit_distance"))
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and the minimum `edit_distance` per row.

    Rows with a null or duplicate `doc_id` are evaluated independently, based on their own text.
    """
    matches = find_contamination(docs, benchmark, rule)
    doc_matches = matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.min("edit_distance").alias("edit_distance"),
    )
    return left_join_on_row_key(
        with_row_key(docs), maybe_broadcast(doc_matches, matches.count())
    ).selectExpr(
        "doc_id",
        "edit_distance IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "edit_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the schema unchanged."""
    return anti_join_on_row_key(docs, find_contamination(docs, benchmark, rule))


def split_normalized_words(texts: list[str | None]) -> TokenizedTexts:
    """Tokenize each text into runs of letters and digits after NFKC normalization and case folding."""
    normalized = (
        unicodedata.normalize("NFKC", text or "").casefold() for text in texts
    )
    cleaned = pa.array(
        [text.encode().translate(_ASCII_SEPARATORS) for text in normalized], pa.string()
    )
    return split_words(
        pc.replace_substring_regex(cleaned, _UNICODE_BOUNDARY_PATTERN, r" \1 ")
    )


def _extract_passages(
    items: list[tuple[int, str]], rule: ContaminationRule
) -> tuple[list[int], list[np.ndarray]]:
    """Split benchmark items into passages and return each passage's item id and word hashes."""
    texts = [(item_id, text, rule.min_words) for item_id, text in items]
    for item_id, text in items:
        if "\n" in text:
            texts += [(item_id, line, rule.min_line_words) for line in text.split("\n")]
    words = split_normalized_words([text for _, text, _ in texts])
    if n_short := np.count_nonzero(words.lengths[: len(items)] < rule.min_words):
        log.warning(
            "not searching for %d items of fewer than %d words", n_short, rule.min_words
        )
    item_ids, passages = [], []
    for (item_id, _, min_words), word_hashes in zip(
        texts, np.split(words.names(), words.bounds[1:])
    ):
        if len(word_hashes) >= min_words:
            chunks = np.array_split(
                word_hashes, math.ceil(len(word_hashes) / rule.max_words)
            )
            item_ids += [item_id] * len(chunks)
            passages += chunks
    return item_ids, passages


def _find_matches(
    keyed_docs: DataFrame, items: list[tuple[int, str]], rule: ContaminationRule
) -> DataFrame:
    item_ids, passages = _extract_passages(items, rule)
    index = cgk.build_index(passages, rule.edit_rate, rule.recall, rule.seed)
    passage_item_ids = pa.array(item_ids, pa.int64())

    def search_block(block: pa.RecordBatch) -> Columns:
        match_batches = cgk.search(
            index, split_normalized_words(block["text"].to_pylist())
        )
        matches = concat_columns([np.empty((3, 0), np.int64), *match_batches])
        rows, passage_ids, distances = np.unique(matches, axis=1)
        return (
            *(block[key].take(rows) for key in ROW_KEY),
            passage_item_ids.take(passage_ids),
            distances,
        )

    return map_blocks(
        keyed_docs, search_block, f"{ROW_KEY_SCHEMA}, item_id bigint, edit_distance int"
    )
