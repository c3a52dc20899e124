"""Queries that run each operator on its full table with production parameters and return a compact report."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm import (
    boilerplate,
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    pivot_index,
    substrings,
    warc,
)
from spendrisk.llm.shingles import SimilarityConfig
from spendrisk.session import resolve_output_folder
from spendrisk.sources.tables import get_table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_reference_sql(query_name: str) -> str:
    """Read the DuckDB reference query in `sql/` that defines the expected result of an exact report."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, using a CRC32 of its id so other engines can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(read_corpus(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at a cosine similarity threshold of 0.95, its cluster and its keep flag."""
    return pivot_index.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 80% of the corpus."""
    return lm_scoring.score_documents(
        read_corpus(spark, data_dir), held_out=is_in_fold(5, 1)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, allowing edits to at most 20% of their words."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on 75% of the corpus."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", is_in_fold(4, 2))
    return (
        language_id.fit_language_identifier(docs.filter("NOT held_out"))
        .identify(docs)
        .drop("text", "lang")
    )


def jaccard_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(4, 0.85)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    return boilerplate.remove_boilerplate(docs).drop("source")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, then read them back and return the page index."""
    output_dir = resolve_output_folder(spark, output)
    warc.write_archives(read_corpus(spark, data_dir, "pages"), f"{output_dir}/archives")
    entries = warc.read_archives(spark, f"{output_dir}/archives")
    return warc.build_page_index(entries, f"{output_dir}/quarantine").drop("url")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the hashes of its token ids and decoded text."""
    return bpe.decode(bpe.encode(read_corpus(spark, data_dir))).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
