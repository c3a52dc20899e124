"""Read and write raw exports: CSV transactions and users, and a JSON category lookup."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.functions.parsing import parse_integer
from spendrisk.session import set_utc_timezone
from spendrisk.sources.filesystem import FileSystem, require_path

log = logging.getLogger(__name__)

DEFAULT_NAMES = {
    "transactions": "transactions.csv",
    "users": "users.csv",
    "categories": "categories.json",
}

TRANSACTION_COLUMNS = ("client_id", "date", "amount", "mcc")
USER_COLUMNS = (
    "id",
    "current_age",
    "yearly_income",
    "total_debt",
    "per_capita_income",
    "latitude",
    "longitude",
)

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_FEWEST_ROWS_PER_FILE = 50_000
_MOST_ROWS_PER_FILE = 1_000_000
_LARGE_FILE_BYTES = 512 << 20


@dataclass(frozen=True)
class RawFiles:
    """Paths of a raw export. Each path is a file or a folder of files with the same header.

    Multiline CSV files are not splittable, so a large export should consist of many files. With
    `line_breaks=False`, Spark can split a single file across tasks. With `iso_dates`, transaction
    dates may use any ISO 8601 format and include a UTC offset.
    """

    transactions: str
    users: str
    categories: str
    line_breaks: bool = True
    iso_dates: bool = False

    @classmethod
    def in_folder(cls, folder: str) -> "RawFiles":
        """Build the paths from the default file names under `folder`."""
        return cls(
            **{
                field: f"{folder}/{filename}"
                for field, filename in DEFAULT_NAMES.items()
            }
        )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write gzipped CSV with a header, preserving text exactly and sizing files for parallel reads."""
    rows_per_core = df.count() // df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(max(rows_per_core, _FEWEST_ROWS_PER_FILE), _MOST_ROWS_PER_FILE)
    writer = df.write.options(
        **_CSV_OPTIONS, **_CSV_COMPRESSION, maxRecordsPerFile=rows_per_file
    )
    writer.csv(folder, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Collection[str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read all CSV columns as strings, failing on missing required columns or mismatched headers."""
    set_utc_timezone(spark)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    df = reader.csv(require_path(spark, path))
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    return df


def read_transactions(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read raw transactions with integer keys. Amounts, dates and extra columns remain strings."""
    df = read_csv(spark, path, TRANSACTION_COLUMNS, line_breaks)
    if line_breaks and FileSystem(spark, path).mean_file_size(path) > _LARGE_FILE_BYTES:
        log.warning(
            "each file of %s is read by one task; split them or rule out line breaks",
            path,
        )
    key_types = {"id": "bigint", "client_id": "bigint", "mcc": "int"}
    return df.withColumns(
        {
            name: parse_integer(name, dtype)
            for name, dtype in key_types.items()
            if name in df.columns
        }
    )


def read_users(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read raw user profiles, failing on null or duplicate IDs. Monetary columns remain strings."""
    users_df = read_csv(spark, path, USER_COLUMNS, line_breaks).withColumns(
        {
            "id": parse_integer("id", "bigint"),
            "current_age": parse_integer("current_age", "int"),
            "latitude": F.expr("try_cast(latitude AS double)"),
            "longitude": F.expr("try_cast(longitude AS double)"),
        }
    )
    invalid_row = (
        users_df.groupBy("id").count().filter("id IS NULL OR count > 1").first()
    )
    if invalid_row:
        reason = (
            "a null or unreadable id"
            if invalid_row.id is None
            else f"id {invalid_row.id} twice"
        )
        raise ValueError(f"{path} holds {reason}")
    return users_df


def write_categories(categories_df: DataFrame, folder: str) -> None:
    """Write the static `(code, description)` lookup table as a single JSON object."""
    json_expr = (
        "to_json(map_from_entries(sort_array(collect_list(struct(code, description)))))"
    )
    categories_df.selectExpr(json_expr).write.text(folder)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object as one `(code, description)` row per entry, failing on malformed JSON."""
    map_expr = "from_json(value, 'map<string, string>', map('mode', 'FAILFAST'))"
    json_df = spark.read.text(require_path(spark, path), wholetext=True)
    return json_df.selectExpr(f"explode({map_expr}) AS (code, description)")
