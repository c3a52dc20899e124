"""Versioned outputs with atomic commits. Old versions are never deleted.

Each write goes to a new numbered folder under the output path and is committed by writing a
manifest file last. Readers use the latest committed version, so a rerun replaces the output, an
interrupted write leaves the previous version readable, and partial writes are never visible. Each
output supports only one writer at a time. A pointer file records a recent version number, so the
latest version can be found without listing a large number of folders.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendrisk.sources.filesystem import FileSystem, escape_glob

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
_VERSION_DIGITS = 8
_POINTER_FILE = "_recent_version"
_VERSIONS_PER_POINTER = 8


@dataclass(frozen=True)
class Version:
    """A single version of an output: its folder and manifest metadata."""

    folder: str
    manifest: dict

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


def get_version_glob(path: str) -> str:
    """Return a glob matching all version folders of an output, including uncommitted ones."""
    return f"{escape_glob(path)}/v{'[0-9]' * _VERSION_DIGITS}"


@contextmanager
def new_version(
    spark: SparkSession, path: str, **manifest: object
) -> Iterator[Version]:
    """Yield the next version to write to, and commit it if the block exits without an exception."""
    fs = FileSystem(spark, path)
    version_number = _get_latest_version_number(fs, path) + 1
    version = Version(_folder(path, version_number), manifest)
    yield version
    fs.write_text(
        f"{version.folder}/{MANIFEST_FILE}", json.dumps(version.manifest, indent=2)
    )
    if version_number % _VERSIONS_PER_POINTER == 0:
        fs.write_hint(f"{path}/{_POINTER_FILE}", str(version_number))


def find_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version of an output, or `None` if there is none."""
    fs = FileSystem(spark, path)
    for version_number in range(_get_latest_version_number(fs, path), 0, -1):
        manifest_path = f"{_folder(path, version_number)}/{MANIFEST_FILE}"
        if fs.exists(manifest_path):
            return Version(
                _folder(path, version_number), json.loads(fs.read_text(manifest_path))
            )
    return None


def get_current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version, raising `FileNotFoundError` if there is none."""
    version = find_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished output at {path}")
    return version


def ensure_version(
    spark: SparkSession, path: str, inputs: dict, build_fn: Callable[[str], object]
) -> Version:
    """Return a version built from `inputs`, calling `build_fn(path)` if it is missing or stale.

    `build_fn` must record the inputs in its manifest under `built_from`.
    """
    latest_version = find_latest_version(spark, path)
    if latest_version and latest_version.manifest.get("built_from") == inputs:
        log.info("keeping the finished output %s", latest_version.folder)
        return latest_version
    build_fn(path)
    return get_current_version(spark, path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve `<output>` or `<output>/<table>` to its current version. Other paths are unchanged."""
    if version := find_latest_version(spark, path):
        return version.folder
    parent, _, table_name = path.rstrip("/").rpartition("/")
    if parent and not FileSystem(spark, path).exists(path):
        version = find_latest_version(spark, parent)
    return f"{version.folder}/{table_name}" if version else path


def write_parquet(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame backed by the written files."""
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish(df: DataFrame, path: str, **manifest: object) -> DataFrame:
    """Commit `df` as a new version of `path` and return a DataFrame backed by the written files."""
    with new_version(df.sparkSession, path, **manifest) as version:
        return write_parquet(df, version.folder)


def read_published(spark: SparkSession, path: str, table_name: str = "") -> DataFrame:
    """Read the current version of an output, or of one table in a multi-table output."""
    return spark.read.parquet(f"{get_current_version(spark, path).folder}/{table_name}")


def _folder(path: str, version_number: int) -> str:
    return f"{path}/v{version_number:0{_VERSION_DIGITS}d}"


def _get_latest_version_number(fs: FileSystem, path: str) -> int:
    """Return the highest version number, committed or not, or 0. Assumes contiguous numbering."""
    pointer = fs.read_hint(f"{path}/{_POINTER_FILE}")
    if not (pointer.isdigit() and fs.exists(_folder(path, int(pointer)))):
        latest_folder = fs.last_match(get_version_glob(path))
        return int(latest_folder[-_VERSION_DIGITS:]) if latest_folder else 0
    version_number = int(pointer)
    while fs.exists(_folder(path, version_number + 1)):
        version_number += 1
    return version_number
