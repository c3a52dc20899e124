"""Stage two: fit the scaler and the isolation forest on a saved feature table."""

import logging

from pyspark.sql import SparkSession

from spendrisk.config import DEFAULT_SETTINGS, Settings
from spendrisk.model import AnomalyModel
from spendrisk.operators.cohorts import DEFAULT_COHORT
from spendrisk.operators.forest import ForestSpec, fit_forests
from spendrisk.operators.scaling import fit_scaler, with_point
from spendrisk.sources.feature_files import read_features
from spendrisk.sources.models import read_centroids, read_model, write_model
from spendrisk.sources.versions import new_version

log = logging.getLogger(__name__)


def describe_inputs(features_path: str, settings: Settings) -> dict:
    """Return the inputs that determine this stage's output, used to detect a stale model."""
    return {
        "features": features_path,
        "seed": settings.seed,
        "n_trees": settings.n_trees,
        "sample_size": settings.sample_size,
    }


def train_model(
    spark: SparkSession,
    features_path: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    centroids_path: str | None = None,
    file_format: str = "parquet",
    name: str = "trained",
) -> AnomalyModel:
    """Train and publish a model, and return the copy reloaded from storage.

    The model is committed only if every parameter survives a save/load round trip, which
    guarantees identical scores. If `centroids_path` is given, the centroids used to compute the
    `geo_cluster` feature are saved with the model.
    """
    features = read_features(spark, features_path, file_format)
    scaler, n_clients = fit_scaler(features)
    spec = ForestSpec(n_clients, settings)
    points = with_point(features, scaler).selectExpr(
        "*", f"'{DEFAULT_COHORT}' AS cohort"
    )
    centroids = read_centroids(spark, centroids_path) if centroids_path else ()
    model = AnomalyModel(name, centroids, scaler, fit_forests(points, [spec])[0])

    built_from = describe_inputs(features_path, settings)
    with new_version(
        spark, output, built_from=built_from, n_clients=spec.n_clients
    ) as version:
        write_model(spark, model, version.folder)
        reloaded = read_model(spark, version.folder)
        if reloaded != model:
            raise RuntimeError(
                f"the model saved at {version.folder} would score differently"
            )
    log.info("trained %d trees on %d clients", settings.n_trees, spec.n_clients)
    return reloaded
