"""Shared test helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendrisk.plans.definitions import load_report_sql
from spendrisk.sources.tables import SCHEMAS, get_table_path


def expected_rows(report: str, data_dir: str) -> pa.Table:
    """Run the report's reference SQL in DuckDB against the tables under `data_dir`."""
    with duckdb.connect() as conn:
        for table in (*SCHEMAS, "saved_models"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{get_table_path(data_dir, table)}'"
            )
        return conn.sql(load_report_sql(report)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            got, wanted
        ), f"{actual.column_names}\n got    {got}\n wanted {wanted}"


def index_by_client(data: DataFrame | pa.Table) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index("client_id").sort_index()


def create_points_df(spark: SparkSession, points: np.ndarray) -> DataFrame:
    """Create a single-cohort DataFrame with one client per matrix row and IDs starting at 0."""
    table = pa.table({"client_id": range(len(points)), "point": points.tolist()})
    return spark.createDataFrame(table).selectExpr("*", "'all' AS cohort")


def rank_correlation(x, y) -> float:
    return pd.Series(list(x)).rank().corr(pd.Series(list(y)).rank())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_column_indices = sorted(range(len(columns)), key=is_float.__getitem__)
    return sorted(
        zip(*columns), key=lambda row: [_sort_key(row[i]) for i in sort_column_indices]
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value) -> tuple:
    return (0,) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
