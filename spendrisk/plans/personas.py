"""Cluster clients into behavioural personas and score anomalies within each persona."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import DEFAULT_SETTINGS, SEED, Settings
from spendrisk.jobs import fit_side_models
from spendrisk.operators import personas
from spendrisk.operators.personas import N_PERSONAS, Persona
from spendrisk.operators.scaling import with_point
from spendrisk.plans.lender import Lender
from spendrisk.session import resolve_output_folder
from spendrisk.sources.models import write_forests
from spendrisk.sources.versions import new_version


def personas_kmeans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_personas: int = N_PERSONAS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster users into personas with k-means, and save each persona's centroid and size."""
    assignments, _ = _fit_and_assign_personas(
        Lender(spark, data_dir), resolve_output_folder(spark, output), n_personas, seed
    )
    return assignments.selectExpr("client_id", "persona", "distance")


def persona_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_personas: int = N_PERSONAS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save an isolation forest per persona, and score users with their persona's forest."""
    output = resolve_output_folder(spark, output)
    assignments, fitted_personas = _fit_and_assign_personas(
        Lender(spark, data_dir), output, n_personas, settings.seed, "point"
    )
    forests = personas.fit_persona_forests(assignments, fitted_personas, settings)
    with new_version(spark, f"{output}/persona_forests") as version:
        write_forests(spark, forests, "persona", version.folder)
    return personas.with_persona_scores(assignments, forests).selectExpr(
        "client_id", "persona", "persona_size", "path_length", "raw_score"
    )


def personas_gaussian_mixture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_personas: int = N_PERSONAS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a Gaussian mixture, and return each user's persona membership probabilities."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    scaler = dataset.model().scaler
    return fit_side_models.fit_mixture(
        dataset.features(), scaler, output, n_personas, seed
    )


def _fit_and_assign_personas(
    dataset: Lender, output: str, n_personas: int, seed: int, *carry: str
) -> tuple[DataFrame, list[Persona]]:
    model = dataset.model()
    scaled_features = dataset.model_features(model.centroids).transform(
        with_point, model.scaler
    )
    return fit_side_models.fit_personas(
        scaled_features, model.scaler, output, n_personas, seed, carry
    )
