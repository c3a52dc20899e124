"""Run the three stages in order, resuming after the last completed stage."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import (
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLD,
    Settings,
    validate_threshold,
)
from spendrisk.jobs import build_features, score, train
from spendrisk.jobs.build_features import FeatureSetPaths
from spendrisk.jobs.prepare import report_invalid_records
from spendrisk.operators.split import TEST, TRAIN
from spendrisk.sources.raw_files import RawFiles
from spendrisk.sources.versions import ensure_version


def run_assessment(
    spark: SparkSession,
    files: RawFiles,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: int = DEFAULT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on raw files and return explained decisions for the hold-out clients.

    Stages exchange data only through `features`, `model` and `assessment` under `output`. A stage
    is skipped when its committed output was built from the same inputs and settings. With `strict`,
    a malformed date or an invalid lookup key fails the run before any decisions are made.
    """
    validate_threshold(threshold)
    feature_paths = FeatureSetPaths(
        ensure_version(
            spark,
            f"{output}/features",
            build_features.describe_inputs(spark, files, settings),
            lambda path: build_features.build_feature_sets(
                spark, files, path, settings
            ),
        )
    )
    for error_type in ("bad lookup keys", "malformed dates") if strict else ():
        report_invalid_records(
            error_type,
            feature_paths.version.manifest[error_type.replace(" ", "_")],
            strict,
        )
    model_version = ensure_version(
        spark,
        f"{output}/model",
        train.describe_inputs(feature_paths.table(TRAIN), settings),
        lambda path: train.train_model(
            spark, feature_paths.table(TRAIN), path, settings, feature_paths.centroids
        ),
    )
    assessment_version = ensure_version(
        spark,
        f"{output}/assessment",
        score.describe_inputs(
            feature_paths.table(TEST), model_version.folder, threshold
        ),
        lambda path: score.assess_holdout(
            spark, feature_paths, model_version.folder, files, path, threshold
        ),
    )
    return spark.read.parquet(f"{assessment_version.folder}/decisions")
