"""Helpers for reading file streams and starting `foreachBatch` queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendrisk.session import is_local, set_utc_timezone
from spendrisk.sources.tables import SCHEMAS

# State is unbounded without a watermark, so default to RocksDB to keep it off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of the given input table."""
    set_utc_timezone(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to `write_batch`.

    `write_batch` must be idempotent. With a trigger `interval` such as `1 minute`, the query runs
    indefinitely; otherwise it stops after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    spark = stream.sparkSession
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has a state store; the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    # The query copies the session config at startup, so the defaults can be unset afterwards.
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.trigger(**trigger).foreachBatch(write_batch).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context. Lost blocks are recomputed from lineage."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
