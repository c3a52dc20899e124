"""Stage three: compute scores, explanations and decisions from saved features and a saved model."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import DEFAULT_THRESHOLD, validate_threshold
from spendrisk.jobs.build_features import FeatureSetPaths
from spendrisk.operators import explanations, risk
from spendrisk.operators.cleaning import (
    REPORTED_PROFILE_COLUMNS,
    clean_profiles,
    get_reported_profiles,
)
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.split import TEST
from spendrisk.sources.feature_files import read_features
from spendrisk.sources.holdout import read_holdout_ids
from spendrisk.sources.models import read_model
from spendrisk.sources.raw_files import RawFiles, read_users
from spendrisk.sources.versions import new_version, publish, write_parquet

SCORE_COLUMNS = (
    "client_id",
    "path_length",
    "anomaly_score",
    "raw_score",
    "raw_score < 0 AS is_anomaly",
)
DECISION_COLUMNS = (
    "client_id",
    "path_length",
    "raw_score",
    "base_value",
    "shap_values",
    "base_score",
    "discount",
    "adjusted_score",
    "final_score",
    "decision",
    "risk_band",
    "reasons",
    "feature_values",
    *REPORTED_PROFILE_COLUMNS,
)


def score_features(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    output: str,
    model_name: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish every client's anomaly score, without refitting or shuffling."""
    model = read_model(spark, model_path, model_name)
    scored = risk.score(read_features(spark, features_path, file_format), model)
    return publish(scored.selectExpr(*SCORE_COLUMNS), output, model=model.name)


def describe_inputs(features_path: str, model_path: str, threshold: int) -> dict:
    """Return the inputs that determine an assessment's scores, used to detect stale output."""
    return {"features": features_path, "model": model_path, "threshold": threshold}


def publish_assessment(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    users_path: str,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    model_name: str | None = None,
    file_format: str = "parquet",
    line_breaks: bool = True,
) -> DataFrame:
    """Publish `scores`, `attributions` and `decisions` in one commit, and return the decisions.

    All clients in the feature table form one cohort. Each decision is denormalised with its
    explanation and the profile from the user CSV, so lookups need no joins. The decision files are
    range-partitioned by client id.
    """
    validate_threshold(threshold)
    model = read_model(spark, model_path, model_name)
    scored = Cohorts.of(
        risk.score(read_features(spark, features_path, file_format), model)
    )
    profiles = clean_profiles(read_users(spark, users_path, line_breaks))
    assessed = (
        risk.with_risk_scores(scored)
        .transform(risk.with_decisions, threshold)
        .transform(
            lambda df: get_reported_profiles(df.join(profiles, "client_id", "left"))
        )
        .transform(explanations.explain, model, scored.n_rows)
        .stored()
        .rows
    )
    decisions = assessed.select(*DECISION_COLUMNS).orderBy("client_id")
    built_from = describe_inputs(features_path, model_path, threshold)
    with new_version(
        spark, output, built_from=built_from, n_clients=scored.n_rows
    ) as version:
        assessed.selectExpr(*SCORE_COLUMNS).write.parquet(f"{version.folder}/scores")
        explanations.explode_attributions(assessed).write.parquet(
            f"{version.folder}/attributions"
        )
        return write_parquet(decisions, f"{version.folder}/decisions")


def assess_holdout(
    spark: SparkSession,
    feature_sets: FeatureSetPaths,
    model_path: str,
    files: RawFiles,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish the test cohort's assessment. Its client ids must match the saved hold-out ids."""
    path = feature_sets.table(TEST)
    holdout = read_holdout_ids(spark, feature_sets.holdout_ids)
    _validate_holdout_ids(read_features(spark, path, feature_sets.file_format), holdout)
    options = {
        "file_format": feature_sets.file_format,
        "line_breaks": files.line_breaks,
    }
    return publish_assessment(
        spark, path, model_path, files.users, output, threshold, **options
    )


def _validate_holdout_ids(scored: DataFrame, holdout: DataFrame) -> None:
    deltas = scored.selectExpr("client_id", "1 AS n").union(
        holdout.selectExpr("client_id", "-1")
    )
    mismatch = deltas.groupBy("client_id").sum("n").filter("`sum(n)` != 0").first()
    if mismatch:
        raise ValueError(
            f"the scored clients are not the hold-out ids: see {mismatch.client_id}"
        )
