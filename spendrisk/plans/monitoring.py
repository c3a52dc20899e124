"""Monitor portfolio drift, compare models and evaluate them against underwriter labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import (
    BASELINE_DATE,
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLD,
    Settings,
    validate_threshold,
)
from spendrisk.operators import drift, experiments, labels, portfolio, risk
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.geo import COORDINATES
from spendrisk.operators.snapshots import build_quarterly_features
from spendrisk.operators.split import TEST, TRAIN
from spendrisk.plans.lender import CANDIDATE_MODEL, CURRENT_MODEL, Lender
from spendrisk.session import materialize, resolve_output_folder
from spendrisk.sources.models import read_models
from spendrisk.sources.versions import publish


def feature_drift(
    spark: SparkSession, data_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Compute each feature's population stability index (PSI) from `baseline` to the present."""
    features = Lender(spark, data_dir).features_then_and_now(baseline)
    return drift.compute_psi(features.stored(), str(baseline))


def cohort_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each feature's population stability index (PSI) from train to holdout.

    Each cohort is built with its own months, ranks and clip bounds, so a high PSI indicates that
    a model trained on one will not generalize to the other.
    """
    features = Lender(spark, data_dir).split_features(settings)
    return drift.compute_psi(features.stored(), TRAIN, TEST)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in the current model's anomaly score distribution."""
    dataset = Lender(spark, data_dir)
    snapshots, _ = build_quarterly_features(
        dataset.transactions(), dataset.profiles(), COORDINATES
    )
    drift_df = drift.score_drift(
        snapshots.transform(risk.locate_and_score, dataset.model())
    )
    return drift_df.selectExpr("date(cohort) AS as_of", "* EXCEPT (cohort)")


def risk_migration(
    spark: SparkSession, data_dir: str, baseline: date = BASELINE_DATE
) -> DataFrame:
    """Count the users who migrated between risk bands since the `baseline` assessment."""
    scores = risk.with_risk_scores(
        Lender(spark, data_dir).anomaly_scores_then_and_now(baseline)
    )
    return portfolio.compute_band_migration(scores.rows, str(baseline))


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score every user with the current and candidate models, and count changed decisions."""
    validate_threshold(threshold)
    comparison_df = _score_with_both_models(Lender(spark, data_dir)).selectExpr(
        "*",
        f"""CASE int(candidate_score >= {threshold}) - int(current_score >= {threshold})
            WHEN 1 THEN 'newly_rejected' WHEN -1 THEN 'newly_accepted' ELSE 'same'
        END AS change""",
    )
    comparison_df = materialize(comparison_df)
    counts = comparison_df.groupBy("change").agg(F.expr("count(*) AS n_clients"))
    publish(counts, f"{resolve_output_folder(spark, output)}/decision_changes")
    return comparison_df


def model_ab_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an A/B test that assigns half of the applicants to the candidate model.

    Each participant's arm and decision are published. The result compares the arms by approval
    rate and by the share of accepted applicants labelled high risk.
    """
    dataset = Lender(spark, data_dir)
    assignments = experiments.assign_arms(
        dataset.raw("score_requests"), _score_with_both_models(dataset)
    )
    participants = publish(
        assignments, f"{resolve_output_folder(spark, output)}/ab_participants"
    )
    latest_labels = labels.get_latest_labels(dataset.raw("expert_reviews"))
    return experiments.compare_arms(
        participants.join(latest_labels, "client_id", "left")
    )


def backtest_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well quarter-end risk bands predict distress in the following quarter."""
    dataset = Lender(spark, data_dir)
    snapshots, dates = build_quarterly_features(
        dataset.transactions(), dataset.profiles(), COORDINATES
    )
    backtest_snapshots = Cohorts(
        snapshots.rows.filter(~F.col("cohort").isin(dates[-1:])), snapshots.n_rows
    )
    scores = risk.with_risk_scores(
        backtest_snapshots.transform(risk.locate_and_score, dataset.model())
    )
    return experiments.compute_distress_by_band(scores.rows, dataset.transactions())


def score_performance(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate each saved model's risk scores against the latest underwriter labels."""
    validate_threshold(threshold)
    dataset = Lender(spark, data_dir)
    models = read_models(spark, dataset.models_path)
    scores = risk.with_scores_per_model(dataset.features(*COORDINATES), models).rows
    labelled_df = scores.join(
        labels.get_latest_labels(dataset.raw("expert_reviews")), "client_id"
    )
    score_columns = {model.name: f"final_score_{i}" for i, model in enumerate(models)}
    return labels.compute_classification_metrics(
        Cohorts.of(labelled_df), score_columns, threshold
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of high-risk underwriter labels per 10-point bucket of the final score."""
    dataset = Lender(spark, data_dir)
    latest_labels = labels.get_latest_labels(dataset.raw("expert_reviews"))
    scores = dataset.risk_scores(dataset.model()).rows
    return labels.compute_calibration(scores.join(latest_labels, "client_id", "left"))


def _score_with_both_models(dataset: Lender) -> DataFrame:
    models = read_models(
        dataset.spark, dataset.models_path, CURRENT_MODEL, CANDIDATE_MODEL
    )
    return risk.with_scores_per_model(
        dataset.features(*COORDINATES), models
    ).rows.selectExpr(
        "client_id",
        "raw_score_0 AS current_raw_score",
        "raw_score_1 AS candidate_raw_score",
        "final_score_0 AS current_score",
        "final_score_1 AS candidate_score",
    )
