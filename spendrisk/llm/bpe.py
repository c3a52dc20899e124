"""Byte-pair encoding via a lookup table of distinct words, and decoding via a token lookup table.

This supports tokenizers that use an end-of-word suffix and discard whitespace. They encode a word
the same way in any context, so BPE merges only need to run once per distinct word in the corpus.
"""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendrisk.llm.blocks import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    map_partitions,
)
from spendrisk.llm.documents import with_row_key
from spendrisk.llm.vocabularies import read_vocabulary
from spendrisk.llm.word_table import MAX_BROADCAST_WORDS, map_word_entries
from spendrisk.llm.words import WHITESPACE_PATTERN
from spendrisk.llm.workspace import TempWorkspace

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    head_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return `(doc_id, ids)` for every row, matching the tokenizer's encoding of the full `text`.

    No special tokens, truncation or padding are applied. A null or blank text yields no token ids.
    Rows with a null or duplicate `doc_id` are encoded normally, and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = _read_tokenizer_definition(tokenizer_path)
    keyed_docs = with_row_key(docs)
    words = keyed_docs.select(
        F.explode(F.split("text", WHITESPACE_PATTERN)).alias("word")
    )
    word_counts = words.filter("word != ''").groupBy("word").count()

    def concat_ids(
        block: pa.RecordBatch, entries: pa.StructArray, offsets: np.ndarray
    ) -> Columns:
        ids = entries.field("ids")
        return block["doc_id"], to_list_array(ids.flatten(), list_offsets(ids)[offsets])

    with TempWorkspace(spark) as workspace:
        word_table = workspace.store(_encode_words(word_counts, definition))
        schema = "doc_id bigint, ids array<int>"
        return map_word_entries(
            keyed_docs, word_table, concat_ids, schema, TempWorkspace(spark), head_words
        )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace `decoded` with the space-joined tokens of `ids`, including special tokens.

    The id-to-token table is only vocabulary-sized, so it is embedded as an array literal and indexed
    within each row, which preserves token order without a shuffle. Null or unknown ids are skipped,
    and a null array decodes to an empty string.
    """
    definition = json.loads(_read_tokenizer_definition(tokenizer_path))
    id_to_token = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_token |= {
        token["id"]: token["content"] for token in definition["added_tokens"]
    }
    vocab_json = json.dumps(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
    )
    vocab_array = F.from_json(F.lit(vocab_json), "array<string>")
    tokens = F.transform(
        "ids", lambda token_id: F.get(vocab_array, token_id.try_cast("int"))
    )
    return encoded.withColumn("decoded", F.concat_ws(" ", tokens))


def _read_tokenizer_definition(path: str | None) -> str:
    """Read a tokenizer's JSON, check that it encodes word by word, and disable truncation and padding."""
    definition = json.loads(read_vocabulary(path, DEFAULT_TOKENIZER))
    if not definition["model"].get("end_of_word_suffix") or definition.get("decoder"):
        raise ValueError(
            "the tokenizer must mark word ends and have no decoder of its own"
        )
    return json.dumps(definition | {"truncation": None, "padding": None})


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer, cached per worker because each new instance leaks megabytes of memory."""
    return Tokenizer.from_str(definition)


def _encode_words(word_counts: DataFrame, definition: str) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = _load_tokenizer(definition)
        for batch in batches:
            words = batch["word"].to_pylist()
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            ids = to_list_array(
                np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
            )
            yield batch["word"], batch["count"], ids

    encoded = map_partitions(
        word_counts, encode_partition, "word string, count bigint, ids array<int>"
    )
    return encoded.select("word", "count", F.struct("ids").alias("entry"))
