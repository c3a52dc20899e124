"""Fit and save the k-means, mixture and boosted-tree models, which can share input features.

Each function saves its model under `output` and returns its per-client predictions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spendrisk.config import BEHAVIORAL_FEATURES, MODEL_FEATURES, SEED
from spendrisk.model import AnomalyModel, FeatureScale
from spendrisk.operators import boosting, labels, mixture, personas, risk
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.personas import N_PERSONAS, Persona
from spendrisk.operators.split import TRAIN
from spendrisk.sources import side_models
from spendrisk.sources.side_models import SavedModel


def fit_personas(
    features: Cohorts,
    scaler: Sequence[FeatureScale],
    output: str,
    n_personas: int = N_PERSONAS,
    seed: int = SEED,
    passthrough_cols: Sequence[str] = (),
) -> tuple[DataFrame, list[Persona]]:
    """Fit k-means and return the client assignments and the fitted personas.

    The assignments include each client's `persona`, `distance` and `passthrough_cols`.
    """
    vector_sql = personas.persona_features_sql(scaler, BEHAVIORAL_FEATURES)
    clients_df = (
        features.select("client_id", f"{vector_sql} AS traits", *passthrough_cols)
        .stored()
        .rows
    )
    fitted_personas = personas.fit_personas(
        clients_df, len(BEHAVIORAL_FEATURES), n_personas, seed
    )
    saved_model = SavedModel(fitted_personas, list(BEHAVIORAL_FEATURES))
    side_models.write_personas(
        clients_df.sparkSession, saved_model, f"{output}/{side_models.PERSONAS}"
    )
    return personas.with_persona(clients_df, fitted_personas), fitted_personas


def fit_mixture(
    features: Cohorts,
    scaler: Sequence[FeatureScale],
    output: str,
    n_personas: int = N_PERSONAS,
    seed: int = SEED,
) -> DataFrame:
    """Fit the mixture model and return each client's `memberships` and most likely `persona`.

    `features.n_rows` must be an exact count.
    """
    vector_sql = personas.persona_features_sql(scaler, personas.MIXTURE_FEATURES)
    points = features.select("client_id", f"{vector_sql} AS point").stored()
    n_points = features.n_rows
    model = (
        mixture.fit_mixture(points.rows, n_points, n_personas, seed)
        if n_points
        else None
    )
    saved_model = SavedModel(model, list(personas.MIXTURE_FEATURES))
    side_models.write_mixture(
        points.rows.sparkSession, saved_model, f"{output}/{side_models.MIXTURE}"
    )
    if model is None:
        return points.rows.selectExpr(
            "client_id", "0 AS persona", "point AS memberships"
        )
    return points.rows.withColumn("memberships", mixture.memberships(model)).selectExpr(
        "client_id",
        "int(array_position(memberships, array_max(memberships))) - 1 AS persona",
        "memberships",
    )


def fit_fraud_classifier(
    cohorts: Cohorts,
    transactions: DataFrame,
    fraud_checks: DataFrame,
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Fit the fraud classifier and return `label` and `probability` for train and test clients."""
    labelled = cohorts.transform(labels.with_fraud_labels, transactions, fraud_checks)
    path = f"{output}/{side_models.FRAUD_CLASSIFIER}"
    return _train_classifier(
        labelled, BEHAVIORAL_FEATURES, {"auc": "probability"}, path, seed
    )


def fit_second_stage(
    cohorts: Cohorts,
    model: AnomalyModel,
    reviews: DataFrame,
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Fit the second-stage classifier on the latest review labels.

    Return `raw_score`, `label` and predicted `probability` for train and test clients.
    """
    labels_df = labels.get_latest_labels(reviews)
    scored = cohorts.transform(risk.score, model)
    labelled = scored.transform(lambda df: df.join(labels_df, "client_id", "left"))
    score_exprs = {"first_stage_auc": "-raw_score", "second_stage_auc": "probability"}
    path = f"{output}/{side_models.SECOND_STAGE}"
    return _train_classifier(
        labelled, ("raw_score", *MODEL_FEATURES), score_exprs, path, seed
    )


def _train_classifier(
    labelled: Cohorts,
    feature_cols: Sequence[str],
    score_exprs: Mapping[str, str],
    path: str,
    seed: int,
) -> DataFrame:
    """Fit on the train cohort, predict for all cohorts, and publish the `model` and `metrics`."""
    examples = labelled.select("client_id", "label", *feature_cols).stored()
    model = boosting.fit_classifier(examples.only(TRAIN).rows, feature_cols, seed)
    predictions = examples.transform(
        boosting.with_probability, model, feature_cols
    ).stored_if_large()
    metrics = labels.evaluate_scores(predictions, score_exprs)
    side_models.write_classifier(SavedModel(model, list(feature_cols)), metrics, path)
    return predictions.rows
