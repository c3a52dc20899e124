"""Replay a stored table as a stream, ingesting only new rows on subsequent runs."""

import math

from pyspark.sql import DataFrame, SparkSession

from spendrisk.sources.filesystem import FileSystem, escape_glob, list_files
from spendrisk.sources.tables import read_table, get_table_path
from spendrisk.sources.versions import Version, find_latest_version, new_version
from spendrisk.streaming.runner import read_file_stream

_FILES_PER_BATCH = 4


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Stream a stored table in several micro-batches to backfill historical data.

    Micro-batches consume whole files, so rows added since the last call are first split into enough
    files under `staging_dir`. Each increment is committed together with a listing of the source
    table's files. Only new files are read, unless a previously listed file was rewritten or removed.
    In that case the table is diffed against the staged rows, and any deleted row raises an error
    because the stream cannot retract rows.
    """
    fs = FileSystem(spark, staging_dir)
    stream_dir = f"{staging_dir}/arrived"
    fs.make_folder(stream_dir)
    version = find_latest_version(spark, staging_dir)
    if version:
        _move_pending_files(fs, version, stream_dir)

    reader = spark.read.schema(read_table(spark, data_dir, table_name).schema)
    listing_df = list_files(spark, [get_table_path(data_dir, table_name)])
    current_files = set(listing_df.collect())
    seen_files = (
        set(spark.read.parquet(f"{version.folder}/files").collect())
        if version
        else set()
    )
    if version is None or current_files != seen_files:
        if seen_files <= current_files:
            new_df = reader.parquet(
                *sorted(escape_glob(file.path) for file in current_files - seen_files)
            )
        else:
            source_df = reader.parquet(
                *(escape_glob(file.path) for file in current_files)
            )
            new_df = _get_new_rows(source_df, reader.parquet(stream_dir), table_name)
        with new_version(spark, staging_dir) as version:
            rows_per_file = max(
                1, math.ceil(new_df.count() / (_FILES_PER_BATCH * n_batches))
            )
            new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{version.folder}/rows"
            )
            listing_df.write.parquet(f"{version.folder}/files")
            version.manifest["n_files"] = len(_list_pending_files(fs, version))
        _move_pending_files(fs, version, stream_dir)
    return read_file_stream(
        spark,
        stream_dir,
        table_name,
        math.ceil(version.manifest["n_files"] / n_batches),
    )


def _get_new_rows(
    source_df: DataFrame, staged_df: DataFrame, table_name: str
) -> DataFrame:
    if not staged_df.exceptAll(source_df).isEmpty():
        raise ValueError(
            f"{table_name} has lost rows that were already streamed; use a new output"
        )
    return source_df.exceptAll(staged_df)


def _list_pending_files(fs: FileSystem, version: Version) -> list[str]:
    return fs.matches(f"{escape_glob(version.folder)}/rows/part-*")


def _move_pending_files(fs: FileSystem, version: Version, stream_dir: str) -> None:
    """Move committed files to the stream's input folder. If interrupted, the next call resumes."""
    for path in _list_pending_files(fs, version):
        fs.rename(path, f"{stream_dir}/{path.rpartition('/')[2]}")
