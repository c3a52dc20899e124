"""Tests comparing per-word BPE encoding with the reference tokenizer's full-text encoding."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from spendrisk.llm import bpe, queries
from spendrisk.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, sort_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary(None, bpe.DEFAULT_TOKENIZER))


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("head_words", [0, 20, 100_000])
def test_encoding_matches_reference_tokenizer_on_edge_cases(
    spark, tokenizer, head_words
):
    rng = random.Random(0)
    fragments = [
        *"aeΣς'sİ1.  \n\t\x0b\x85\xa0́ 　\x00😀中",
        "<|endoftext|>",
        "'ll",
        "The",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, "long text " * 30_000, "z" * 20_000])
    )
    rows += [(None, "no id"), (None, "none either"), rows[3], (3, "the same id")]
    actual = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), head_words=head_words)
    ).collect()
    expected = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_decode_skips_unknown_token_ids(spark, tokenizer):
    df = spark.createDataFrame(
        [([320, None, -1, 99_999, 49_407],), (None,)], "ids array<bigint>"
    )
    expected = tokenizer.decode([320, 99_999, 49_407], skip_special_tokens=False)
    assert [row.decoded for row in bpe.decode(df).collect()] == [expected, ""]


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="must mark word ends"):
        bpe.encode(
            create_documents_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        )


def test_round_trip_digests_match_reference_tokenizer(spark, small_dir, tokenizer):
    expected = []
    for row in queries.read_corpus(spark, small_dir).collect():
        token_ids, decoded = round_trip(tokenizer, row.text)
        texts = " ".join(map(str, token_ids)), decoded
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(token_ids), *digests))
    assert sort_rows(queries.bpe_round_trip(spark, small_dir).collect()) == sort_rows(
        expected
    )
