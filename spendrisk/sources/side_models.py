"""Save and load auxiliary models together with their input feature names."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from spendrisk.operators.mixture import GaussianMixtureParams
from spendrisk.operators.personas import Persona
from spendrisk.sources.filesystem import FileSystem
from spendrisk.sources.models import create_small_df
from spendrisk.sources.versions import get_current_version, new_version, publish

# Subfolder name for each model under a common output folder.
PERSONAS, MIXTURE = "personas", "persona_mixture"
FRAUD_CLASSIFIER = "fraud_classifier"
SECOND_STAGE = "second_stage"

_PERSONA_SCHEMA = "persona int, n_clients bigint, centre array<double>"
_COMPONENT_SCHEMA = (
    "persona int, weight double, mean array<double>, covariance array<array<double>>"
)


class SavedModel[Model](NamedTuple):
    """A model and its ordered input feature names. `model` is `None` if it had no training data."""

    model: Model | None
    inputs: list[str]


def write_personas(
    spark: SparkSession, saved_model: SavedModel[Sequence[Persona]], path: str
) -> None:
    """Publish each persona's size and centroid."""
    publish(
        create_small_df(spark, saved_model.model, _PERSONA_SCHEMA),
        path,
        inputs=saved_model.inputs,
    )


def read_personas(spark: SparkSession, path: str) -> SavedModel[Sequence[Persona]]:
    """Load the personas, sorted by ID."""
    rows, inputs = _read_sorted_rows_and_inputs(spark, path)
    return SavedModel([Persona(*row) for row in rows] or None, inputs)


def write_mixture(
    spark: SparkSession, saved_model: SavedModel[GaussianMixtureParams], path: str
) -> None:
    """Publish each Gaussian mixture component's weight, mean and covariance matrix."""
    components = zip(*(parameter.tolist() for parameter in saved_model.model or ()))
    rows = [
        (component_id, *component) for component_id, component in enumerate(components)
    ]
    publish(
        create_small_df(spark, rows, _COMPONENT_SCHEMA), path, inputs=saved_model.inputs
    )


def read_mixture(spark: SparkSession, path: str) -> SavedModel[GaussianMixtureParams]:
    """Load the Gaussian mixture components, sorted by ID."""
    rows, inputs = _read_sorted_rows_and_inputs(spark, path)
    parameters = map(np.array, zip(*(row[1:] for row in rows)))
    return SavedModel(GaussianMixtureParams(*parameters) if rows else None, inputs)


def write_classifier(
    saved_model: SavedModel[GBTClassificationModel], metrics_df: DataFrame, path: str
) -> None:
    """Publish a GBT classifier and its metrics to the `model` and `metrics` subfolders."""
    with new_version(
        metrics_df.sparkSession, path, inputs=saved_model.inputs
    ) as version:
        if saved_model.model is not None:
            saved_model.model.write().save(f"{version.folder}/model")
        metrics_df.write.parquet(f"{version.folder}/metrics")


def read_classifier(
    spark: SparkSession, path: str
) -> SavedModel[GBTClassificationModel]:
    """Load a GBT classifier."""
    version = get_current_version(spark, path)
    folder = f"{version.folder}/model"
    model = (
        GBTClassificationModel.load(folder)
        if FileSystem(spark, path).exists(folder)
        else None
    )
    return SavedModel(model, version.manifest["inputs"])


def _read_sorted_rows_and_inputs(
    spark: SparkSession, path: str
) -> tuple[list[tuple], list[str]]:
    version = get_current_version(spark, path)
    return (
        sorted(spark.read.parquet(version.folder).collect()),
        version.manifest["inputs"],
    )
