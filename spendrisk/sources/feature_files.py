"""Read and write feature tables: `client_id` followed by the sixteen features in model order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import FEATURE_TYPES
from spendrisk.sources.filesystem import require_path

_COLUMN_TYPES = {"client_id": "bigint", **FEATURE_TYPES}
COLUMNS = list(_COLUMN_TYPES)
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())


def write_features(
    features_df: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Write a new feature table as Parquet or CSV with a header. Both preserve full precision."""
    features_df.selectExpr(*COLUMNS).write.format(file_format).option(
        "header", True
    ).save(folder)


def read_features(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a feature table, validating column names and order since models index by position."""
    require_path(spark, path)
    if file_format == "csv":
        _validate_columns(spark.read.csv(path, header=True).columns, path)
        return spark.read.csv(
            path, SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
        )
    features_df = spark.read.format(file_format).load(path)
    _validate_columns(features_df.columns, path)
    return features_df


def _validate_columns(columns: Sequence[str], path: str) -> None:
    if list(columns) != COLUMNS:
        raise ValueError(
            f"{path} is not a feature table: expected {COLUMNS}, found {list(columns)}"
        )
