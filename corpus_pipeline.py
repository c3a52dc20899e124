"""Five-stage pipeline that turns raw documents into a cleaned, tokenized training corpus.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm import boilerplate, bpe, decontamination, jaccard_join, language_id
from spendrisk.llm.queries import read_corpus
from spendrisk.session import resolve_output_folder
from spendrisk.sources.versions import publish


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. Without labels, no language is known.
    """
    return language_id.fit_language_identifier(docs).drop_rejected(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute `n_chars`, and drop blank or null texts."""
    cleaned_df = boilerplate.remove_boilerplate(docs, with_counts=False)
    non_blank_df = cleaned_df.filter(F.col("text").rlike(r"\S"))
    return non_blank_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's lowest id."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and the SHA-256 of its decoded text."""
    return bpe.decode(bpe.encode(docs)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, publishing each as Parquet in `output` and reading it back."""
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
