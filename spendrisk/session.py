"""SparkSession setup, the shared working folder and reliable checkpointing."""

import posixpath
import tempfile
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendrisk.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which is far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("spendrisk")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC so timestamp parsing and date truncation match the inputs."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return an integer from the session config, or `default` if it is unset."""
    return int(spark.conf.get(key, str(default)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark checkpoints into a uniquely named direct subfolder of the configured folder.
        expected_parent = posixpath.normpath(urlparse(configured_dir).path)
        if not (
            current_dir and posixpath.dirname(current_dir).endswith(expected_parent)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendrisk-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a new session-scoped folder on shared storage."""
    if output is not None:
        return output
    return TemporaryFolder(spark, get_shared_folder(spark)).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, object]:
    """Materialize `df` and evaluate a SQL aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"{agg_expr} AS measured"))
    )
    return materialized_df, observation.get["measured"]
