"""End-to-end tests for the five-stage corpus pipeline, using documents with injected defects."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from spendrisk.sources.tables import get_table_path
from spendrisk.sources.versions import read_published
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


def write_corpus(target_dir: Path, source_dir: str, rows: list[dict]) -> str:
    """Write `rows` as `documents` with extra columns, and copy the benchmark from `source_dir`."""
    docs = pa.Table.from_pylist(
        rows, pq.read_schema(get_table_path(source_dir, "documents"))
    )
    for name in (*CONFLICTING_COLUMN_NAMES, "n_lines", "rejected"):
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, target_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(get_table_path(source_dir, "benchmark")),
        target_dir / "benchmark.parquet",
    )
    return str(target_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, small_dir, tmp_path, output
):
    rows = pq.read_table(get_table_path(small_dir, "documents")).to_pylist()
    benchmark_text = pq.read_table(get_table_path(small_dir, "benchmark"))["text"][
        0
    ].as_py()
    words = " ".join(row["text"] for row in rows if row["lang"] == "en").split()[::-7]
    unique_texts = [" ".join(words[200 * i : 200 * (i + 1)]) for i in range(16)]
    injected = {1000 + i: f"{unique_texts[i]}\nAll rights reserved" for i in range(12)}
    injected |= {
        2000: None,
        2001: "1 2 3",
        2002: "Собака бежит",
        2003: "All rights reserved",
    }
    injected |= {
        3000: unique_texts[12],
        3001: unique_texts[12],
        3002: f"{unique_texts[12]} and the",
        None: unique_texts[13],
    }
    injected |= {
        4000: f"{unique_texts[14]} {benchmark_text}",
        5000: f"{unique_texts[15]} " * 500,
    }
    rows += [
        {"doc_id": i, "text": text, "source": f"site {i}"}
        for i, text in injected.items()
    ]
    data_dir = write_corpus(tmp_path, small_dir, [*rows, rows[-1]])

    tokenized_rows = corpus_pipeline.run(spark, data_dir, output).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_outputs = [
        read_published(spark, f"{output}/{name}").toArrow() for name in stage_names
    ]
    columns = pq.read_schema(get_table_path(data_dir, "documents")).names
    assert all(stage.column_names == columns for stage in stage_outputs)
    assert {stage_outputs[-1][name][0].as_py() for name in columns[5:]} == {"extra"}

    dropped_ids = [
        injected.keys() - set(stage["doc_id"].to_pylist()) for stage in stage_outputs
    ]
    assert dropped_ids[0] - {2003} == {2000, 2001, 2002} and dropped_ids[1] == {
        2000,
        2001,
        2002,
        2003,
    }
    assert dropped_ids[2] - dropped_ids[1] == {3001, 3002} and dropped_ids[
        3
    ] - dropped_ids[2] == {4000}
    retained_by_id = {row["doc_id"]: row for row in stage_outputs[-1].to_pylist()}
    assert (retained_by_id[1000]["text"], retained_by_id[1000]["n_chars"]) == (
        unique_texts[0],
        len(unique_texts[0]),
    )
    assert (
        len(tokenized_rows)
        == len(stage_outputs[-1])
        == len(retained_by_id) + 1
        > 0.8 * len(rows)
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized_rows)


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, small_dir, [])).collect()
        == []
    )
