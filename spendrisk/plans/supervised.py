"""Build client labels and train supervised models on them."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import BASELINE_DATE, DEFAULT_SETTINGS, MODEL_FEATURES, Settings
from spendrisk.jobs import fit_side_models, side_models
from spendrisk.operators import geo, labels
from spendrisk.operators.cohorts import DEFAULT_COHORT, Cohorts
from spendrisk.operators.split import split_cohorts
from spendrisk.plans.lender import CURRENT_MODEL, Lender
from spendrisk.session import materialize_with_metric, resolve_output_folder
from spendrisk.sources.versions import new_version, publish, write_parquet

log = logging.getLogger(__name__)


def fraud_client_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one fraud label per active user, recording the positive share in the manifest."""
    dataset = Lender(spark, data_dir)
    clients = dataset.active_profiles().select("client_id")
    labelled_df = labels.with_fraud_labels(clients, *_read_fraud_tables(dataset))
    labelled_df, positive_share = materialize_with_metric(labelled_df, "avg(label)")
    log.info(
        "share of labelled users with a fraudulent transaction: %s", positive_share
    )
    return publish(
        labelled_df,
        f"{resolve_output_folder(spark, output)}/client_labels",
        positive_share=positive_share,
    )


def fraud_label_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train gradient-boosted trees to predict whether a user has had a fraudulent transaction."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    cohorts = split_cohorts(dataset.features(), settings)
    fraud_tables = _read_fraud_tables(dataset)
    predictions = fit_side_models.fit_fraud_classifier(
        cohorts, *fraud_tables, output, settings.seed
    )
    return predictions.selectExpr("client_id", "cohort", "label", "probability")


def two_stage_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refine the anomaly score with gradient-boosted trees trained on underwriter labels."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    model = dataset.model()
    reviews = dataset.raw("expert_reviews")
    cohorts = split_cohorts(dataset.model_features(model.centroids), settings)
    predictions = fit_side_models.fit_second_stage(
        cohorts, model, reviews, output, settings.seed
    )
    return predictions.selectExpr(
        "client_id", "cohort", "raw_score", "label", "probability"
    )


def apply_side_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline: date = BASELINE_DATE,
) -> DataFrame:
    """Fit and save the persona and gradient-boosted models, then reload them for inference.

    Inference runs on two populations: the `present` users and the `earlier` snapshot at
    `baseline`. Features for both are computed once, and all four models are trained on `present`.
    """
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    model = dataset.model()
    features_df = dataset.features_then_and_now(baseline, *geo.COORDINATES).rows
    population_expr = (
        f"if(cohort = '{DEFAULT_COHORT}', 'present', 'earlier') AS population"
    )
    with new_version(spark, f"{output}/population_features") as version:
        clustered_df = geo.with_geo_cluster(features_df, model.centroids)
        model_input_df = clustered_df.selectExpr(
            population_expr, "client_id", *MODEL_FEATURES
        )
        saved_df = write_parquet(model_input_df, version.folder)

    current_features = Cohorts.of(
        saved_df.filter("population = 'present'").drop("population")
    )
    fit_side_models.fit_personas(current_features, model.scaler, output)
    fit_side_models.fit_mixture(current_features, model.scaler, output)
    cohorts = split_cohorts(current_features)
    fit_side_models.fit_fraud_classifier(cohorts, *_read_fraud_tables(dataset), output)
    fit_side_models.fit_second_stage(
        cohorts, model, dataset.raw("expert_reviews"), output
    )

    path = f"{output}/side_predictions"
    return side_models.apply_side_models(
        spark, version.folder, output, dataset.models_path, path, CURRENT_MODEL
    )


def _read_fraud_tables(dataset: Lender) -> tuple[DataFrame, DataFrame]:
    return dataset.raw("card_transactions"), dataset.raw("fraud_labels")
