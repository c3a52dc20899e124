import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spendrisk.operators.cohorts import SORT_ROWS_SETTING
from spendrisk.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from spendrisk.session import create_session
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import session_settings

# Low thresholds force tiny inputs through the code paths for tables too large for a single task.
LARGE_DATA_SETTINGS = {
    SORT_ROWS_SETTING: 3,
    BROADCAST_ROWS_SETTING: 40,
    HOT_KEY_ROWS_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test with both the small-table and large-table query plans."""
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def reversed_odd_dir(tmp_path_factory) -> str:
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    return write_tables(tmp_path_factory.mktemp("reversed"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
