"""Row key helpers for joining results computed on a text back to its source row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.operators.joins import maybe_broadcast

ROW_KEY = ("row_hash", "doc_id")
ROW_KEY_SCHEMA = "row_hash bigint, doc_id bigint"


def with_row_key(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `ROW_KEY`, `text` and `extra_cols`. The key distinguishes texts that share a `doc_id`."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    return docs.select(_row_hash(docs).alias("row_hash"), doc_id, text, *extra_cols)


def left_join_on_row_key(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results`, which must be unique on `ROW_KEY`, using a null-safe match on `doc_id`.

    Results grow with the corpus, so this uses a sort-merge join regardless of size, unless the
    caller has counted them and added a broadcast hint.
    """
    right = results.withColumnsRenamed({"row_hash": "found_hash", "doc_id": "found_id"})
    join_condition = F.expr("row_hash = found_hash AND doc_id <=> found_id")
    return (
        keyed_docs.hint("merge")
        .join(right, join_condition, "left")
        .drop("found_hash", "found_id")
    )


def anti_join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows whose `ROW_KEY` is not in the materialized `results`, keeping all columns."""
    keys = maybe_broadcast(results.select(*ROW_KEY), results.count())
    join_condition = (_row_hash(docs) == keys["row_hash"]) & docs["doc_id"].eqNullSafe(
        keys["doc_id"]
    )
    return docs.join(keys, join_condition, "left_anti")


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))
