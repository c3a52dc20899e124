"""File operations missing from the DataFrame API, for any storage that Spark supports."""

import re
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return all paths that match a glob, in ascending order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob, or `None`."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def mean_file_size(self, path: str) -> float:
        """Return the size of a file, or the mean file size under a folder, in bytes."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getLength() / max(summary.getFileCount(), 1)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file, raising `FileExistsError` if the destination exists."""
        if self.exists(new_path):
            raise FileExistsError(new_path)
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not create {new_path}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.pending"
        self.write_hint(temp_path, text)
        self.rename(temp_path, path)

    def write_hint(self, path: str, text: str) -> None:
        """Overwrite a small file non-atomically. Readers must tolerate a missing or partial file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_hint(self, path: str) -> str:
        """Read a hint file, returning an empty string if it is missing or unreadable mid-write."""
        try:
            return self.read_text(path) if self.exists(path) else ""
        except Py4JJavaError:
            return ""


class TemporaryFolder(FileSystem):
    """A new, uniquely named folder under `parent`, deleted on JVM exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/output-{uuid.uuid4().hex}"
        if self.exists(self.path):
            raise FileExistsError(self.path)
        self.make_folder(self.path)
        self._made = self._path(self.path)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, raising `FileNotFoundError` if it does not exist."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """List the `path`, `length` and `modified` time of files under `paths` without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([require_path(spark, path) for path in paths])
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Return a combined hash of the path, size and modification time of all files under `paths`."""
    return list_files(spark, paths).selectExpr("bit_xor(xxhash64(*))").first()[0]
