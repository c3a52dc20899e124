"""Materialize intermediate tables in the cluster's shared folder, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.session import get_shared_folder
from spendrisk.sources.filesystem import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


class TempWorkspace:
    """A temporary folder for one operator's intermediate tables.

    When used as a context manager, the tables are deleted on exit. Otherwise they last until the
    session ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, releasing its upstream shuffle files."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        with _temporarily_enable(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def persist_for_session(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that an operator's result depends on, until the session ends."""
    return TempWorkspace(df.sparkSession).store(df)


def filter_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Keep the rows whose `count` reaches a threshold chosen to return at most `limit` rows.

    The threshold comes from a log-scale histogram, which avoids sorting the table and keeps or
    drops tied rows together. `counts_df` should be materialized.
    """
    bucket = F.floor(8 * F.log2("count"))
    min_bucket, n_rows = None, 0
    for row in sorted(
        counts_df.groupBy(bucket.alias("level")).count().collect(), reverse=True
    ):
        n_rows += row["count"]
        if n_rows > limit:
            break
        min_bucket = row.level
    return counts_df.filter(bucket >= F.lit(min_bucket))


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)
