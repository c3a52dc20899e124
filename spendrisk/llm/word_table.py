"""Join values computed once per distinct word back to every occurrence of that word.

A corpus has too many distinct words to broadcast and too many occurrences to shuffle as rows, so
the join is split by frequency. A bounded set of the most frequent words is broadcast, which covers
nearly all occurrences and all hot keys. The remaining occurrences are shuffle-joined to the full
table and then back to their documents, which are shuffled as packed word ranks instead of text.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spendrisk.llm.blocks import Columns, to_list_array, lengths_to_offsets, map_blocks
from spendrisk.llm.documents import ROW_KEY, left_join_on_row_key
from spendrisk.llm.words import find_sorted, hash_strings, split_words
from spendrisk.llm.workspace import TempWorkspace, filter_most_frequent
from spendrisk.operators.joins import join_lookup

MAX_BROADCAST_WORDS = 1_000_000
_BROADCAST_BYTES_PER_WORD = 24
_RANK_TYPE = np.dtype("<i4")

# Takes a block of documents, the table entry for each word position, and the document offsets.
Kernel = Callable[[pa.RecordBatch, pa.StructArray, np.ndarray], Columns]


def map_word_entries(
    keyed_docs: DataFrame,
    word_table: DataFrame,
    kernel: Kernel,
    schema: str,
    workspace: TempWorkspace,
    head_words: int = MAX_BROADCAST_WORDS,
    lower_case: bool = False,
    save_disk: bool = True,
) -> DataFrame:
    """Apply `kernel` to the documents, passing the entries of their words instead of the text.

    `word_table` must be materialized and hold `(word, count, entry struct)` for every word in the
    documents. At most `head_words` short words are broadcast; this limit does not affect the
    result. The result reads from `workspace`.

    `save_disk` trades runtime for disk space: the texts are tokenized twice, each join is
    materialized so its shuffle files can be deleted, and the result no longer reads from
    `word_table`.
    """
    spark = keyed_docs.sparkSession
    vocabulary = _BroadcastVocabulary(word_table, head_words)

    def encode_ranks(block: pa.RecordBatch) -> Columns:
        words = split_words(
            pc.ascii_lower(block["text"]) if lower_case else block["text"]
        )
        ranks = vocabulary.ranks(words.distinct)[words.codes]
        rare_positions = np.flatnonzero(ranks == 0)
        rare_words = to_list_array(
            words.distinct.take(words.codes[rare_positions]),
            rare_positions.searchsorted(words.bounds),
        )
        return (
            *block.drop_columns("text").columns,
            _pack_ranks(ranks, words.bounds),
            rare_words,
        )

    def apply_kernel(block: pa.RecordBatch) -> Columns:
        ranks, offsets = _unpack_ranks(block["ranks"])
        common_entries = vocabulary.entries(ranks[ranks > 0])
        rare_entries = block["rare"].flatten().field("entry").cast(common_entries.type)
        n_rare = np.cumsum(ranks == 0)
        indices = np.where(
            ranks == 0, len(common_entries) + n_rare - 1, np.arange(len(ranks)) - n_rare
        )
        return kernel(
            block,
            pa.concat_arrays([common_entries, rare_entries]).take(indices),
            offsets,
        )

    passthrough_ddl = keyed_docs.drop("text").schema.toDDL()
    ranked_df = map_blocks(
        keyed_docs,
        encode_ranks,
        f"{passthrough_ddl}, ranks binary, spelled array<string>",
    )
    if not save_disk:
        ranked_df = workspace.store(ranked_df)
    rare_words_df = ranked_df.select(
        *ROW_KEY, F.posexplode("spelled").alias("position", "word")
    )
    if save_disk:
        with TempWorkspace(spark) as scratch:
            matched_df = scratch.store(
                _join_word_table(scratch.store(rare_words_df), word_table)
            )
            rare_entries_df = workspace.store(_group_by_document(matched_df))
    else:
        rare_entries_df = _group_by_document(
            _join_word_table(rare_words_df, word_table)
        )
    joined_df = left_join_on_row_key(ranked_df.drop("spelled"), rare_entries_df)
    return map_blocks(joined_df, apply_kernel, schema, by="ranks")


def _join_word_table(positions_df: DataFrame, word_table: DataFrame) -> DataFrame:
    return join_lookup(positions_df, word_table, ["word"], "inner").drop(
        "word", "count"
    )


def _group_by_document(matched_df: DataFrame) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_set(F.struct("position", "entry"))).alias(
        "rare"
    )
    return matched_df.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(sorted_entries)


class _BroadcastVocabulary:
    """The most frequent words of a word table, ranked from 1.

    They are broadcast as compressed batches, which each worker decompresses and indexes once.
    """

    def __init__(self, word_table: DataFrame, head_words: int):
        short_words_df = word_table.where(
            F.octet_length("word") <= _BROADCAST_BYTES_PER_WORD
        )
        top_words_df = filter_most_frequent(short_words_df, head_words).orderBy(
            F.desc("count"), "word"
        )
        entries_df = top_words_df.select("word", "entry")
        compressed_df = map_blocks(
            entries_df,
            lambda batch: [[_compress_batch(batch)]],
            "batch binary",
            by="word",
        )
        empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(entries_df.schema))
        batches = [row.batch for row in compressed_df.collect()] or [
            _compress_batch(empty_batch)
        ]
        self._shared = word_table.sparkSession.sparkContext.broadcast(
            {"batches": batches}
        )

    def ranks(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's rank, or 0 if it is not in the broadcast vocabulary.

        Words are looked up by hash, then compared as strings to rule out collisions.
        """
        vocabulary, sorted_hashes, rows_by_hash = self._index()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hits = find_sorted(sorted_hashes, hashes[order])
        word_indices = order[hits >= 0]
        vocab_indices = rows_by_hash[hits[hits >= 0]]
        exact_matches = np.flatnonzero(
            pc.equal(vocabulary["word"].take(vocab_indices), words.take(word_indices))
        )
        ranks = np.zeros(len(words), _RANK_TYPE)
        ranks[word_indices[exact_matches]] = vocab_indices[exact_matches] + 1
        return ranks

    def entries(self, ranks: np.ndarray) -> pa.StructArray:
        return self._index()[0]["entry"].take(ranks - 1)

    def _index(self) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        cache = self._shared.value
        if "index" not in cache:
            batches = [
                pa.ipc.open_stream(batch).read_next_batch()
                for batch in cache["batches"]
            ]
            hashes = np.concatenate([hash_strings(batch["word"]) for batch in batches])
            order = np.argsort(hashes)
            cache["index"] = pa.concat_batches(batches), hashes[order], order
        return cache["index"]


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pack_ranks(ranks: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each document's ranks in byte-plane order, since the high bytes are mostly 0."""
    planes = ranks.view(np.uint8).reshape(-1, _RANK_TYPE.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(planes[:, start:end].tobytes()) for start, end in pairwise(offsets)
    ]


def _unpack_ranks(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    buffers = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    doc_planes = [
        np.frombuffer(buffer, np.uint8).reshape(_RANK_TYPE.itemsize, -1)
        for buffer in buffers
    ]
    ranks = np.concatenate(doc_planes, axis=1).T.ravel().view(_RANK_TYPE)
    return ranks, lengths_to_offsets([planes.shape[1] for planes in doc_planes])
