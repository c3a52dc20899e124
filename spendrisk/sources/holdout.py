"""Read and write the holdout cohort's client IDs as JSON."""

from pyspark.sql import DataFrame, SparkSession


def write_holdout_ids(clients_df: DataFrame, folder: str) -> None:
    """Write `{"client_id": n}` records as JSON Lines, which supports parallel reads and writes."""
    clients_df.select("client_id").write.json(folder)


def read_holdout_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read client IDs stored as JSON Lines or as a single JSON array."""
    first_chars_df = spark.read.text(path).selectExpr(
        r"regexp_substr(value, r'\S') AS opening"
    )
    first_row = first_chars_df.dropna().first()
    if first_row is None or first_row.opening != "[":
        return spark.read.json(path, "client_id bigint", mode="FAILFAST")
    # Use commas as the record separator so even a single large array can be split across tasks.
    elements_df = spark.read.text(path, lineSep=",")
    digits_df = elements_df.selectExpr(
        r"regexp_replace(value, r'^[\s\[]+|[\s\]]+$', '') AS digits"
    )
    return digits_df.filter("digits != ''").selectExpr("bigint(digits) AS client_id")
