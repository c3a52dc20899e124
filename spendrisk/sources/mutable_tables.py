"""Incrementally updated Parquet tables, built on versioned outputs."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendrisk.sources.filesystem import FileSystem
from spendrisk.sources.versions import (
    MANIFEST_FILE,
    get_current_version,
    find_latest_version,
    new_version,
    get_version_glob,
)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by `column` whose partitions can be overwritten independently."""

    spark: SparkSession
    path: str
    column: str

    def replace(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite the given partitions with `df`. Those with no rows in `df` become empty."""
        with new_version(
            self.spark, self.path, schema=df.schema.jsonValue()
        ) as version:
            df.write.partitionBy(self.column).parquet(version.folder)
            fs = FileSystem(self.spark, self.path)
            for partition in partitions:
                fs.make_folder(f"{version.folder}/{self.column}={partition}")

    def folders(self) -> dict[str, str]:
        """Map each partition name (`<column>=<value>`) to its latest committed folder."""
        fs = FileSystem(self.spark, self.path)
        version_glob = get_version_glob(self.path)
        committed = {
            path.rpartition("/")[0]
            for path in fs.matches(f"{version_glob}/{MANIFEST_FILE}")
        }
        latest_folders = {}
        for folder in fs.matches(f"{version_glob}/{self.column}=*"):
            version_folder, _, partition = folder.rpartition("/")
            if version_folder in committed:
                latest_folders[partition] = folder
        return latest_folders

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        schema = StructType.fromJson(
            get_current_version(self.spark, self.path).manifest["schema"]
        )
        reader = self.spark.read.schema(schema)
        reader = reader.options(basePath=self.path, ignoreInvalidPartitionPaths=True)
        return reader.parquet(*self.folders().values()).select(*schema.names)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Each upsert adds a layer, and reads deduplicate by key, keeping the row from the latest layer.
    Once there are `max_layers` layers, the next upsert compacts them into one.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_layers: int = 16

    def upsert(self, df: DataFrame) -> None:
        """Idempotently insert or replace rows by key. `df` must have one row per key."""
        layers = self._layer_names()
        if len(layers) >= self.max_layers:
            df = self._newest([*self._read_layers(layers, df.schema), df])
            layers = []
        schema = df.schema.jsonValue()
        with new_version(
            self.spark, self.path, schema=schema, on_top_of=layers
        ) as version:
            df.write.parquet(version.folder)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = get_current_version(self.spark, self.path)
        layers = [*version.manifest["on_top_of"], version.name]
        schema = StructType.fromJson(version.manifest["schema"])
        return self._newest(self._read_layers(layers, schema))

    def _layer_names(self) -> list[str]:
        version = find_latest_version(self.spark, self.path)
        return [*version.manifest["on_top_of"], version.name] if version else []

    def _read_layers(self, names: list[str], schema: StructType) -> list[DataFrame]:
        return [
            self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
            for name in names
        ]

    def _newest(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        indexed_dfs = (
            df.selectExpr("*", f"{i} AS _layer") for i, df in enumerate(layer_dfs)
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _layer DESC)"
        ranked_df = reduce(DataFrame.unionByName, indexed_dfs).selectExpr(
            "*", f"{rank_expr} AS _age"
        )
        return ranked_df.filter("_age = 1").drop("_layer", "_age")


@dataclass(frozen=True)
class BatchLog:
    """An append-only table in which a retried batch replaces its previous attempt.

    Uses size-tiered compaction: once `fan_in` folders contain the same number of batches, the next
    append merges them into one. Read and write amplification therefore grow only logarithmically.
    """

    spark: SparkSession
    path: str
    fan_in: int = 16

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit a new batch, or replace the latest batch if it has the same `batch_id`."""
        latest_version = find_latest_version(self.spark, self.path)
        batch_counts = (
            dict(latest_version.manifest["n_batches"]) if latest_version else {}
        )
        if latest_version and batch_id < latest_version.manifest["batch_id"]:
            raise ValueError(f"{self.path} already has batches after {batch_id}")
        if latest_version and batch_id == latest_version.manifest["batch_id"]:
            del batch_counts[f"{latest_version.name}/batch"]

        schema = df.schema.jsonValue()
        with new_version(
            self.spark, self.path, schema=schema, batch_id=batch_id
        ) as version:
            df.write.parquet(f"{version.folder}/batch")
            full_tiers = [
                size
                for size, n in Counter(batch_counts.values()).items()
                if n >= self.fan_in
            ]
            if full_tiers:
                to_compact = [
                    name
                    for name, size in batch_counts.items()
                    if size == max(full_tiers)
                ]
                self._read(to_compact, df.schema).write.parquet(
                    f"{version.folder}/folded"
                )
                batch_counts[f"{version.name}/folded"] = sum(
                    map(batch_counts.pop, to_compact)
                )
            version.manifest["n_batches"] = batch_counts | {f"{version.name}/batch": 1}

    def read(self) -> DataFrame:
        """Read all committed batches."""
        manifest = get_current_version(self.spark, self.path).manifest
        return self._read(
            manifest["n_batches"], StructType.fromJson(manifest["schema"])
        )

    def _read(self, names: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )
