"""Anomaly scores, risk scores and loan decisions from the current model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import BASELINE_DATE, DEFAULT_THRESHOLD, validate_threshold
from spendrisk.jobs import lookup, score
from spendrisk.jobs.decisions import DecisionTable
from spendrisk.jobs.prepare import export_raw_files
from spendrisk.operators import explanations, requests, risk
from spendrisk.operators.cohorts import DEFAULT_COHORT
from spendrisk.plans.lender import CURRENT_MODEL, Lender
from spendrisk.session import resolve_output_folder
from spendrisk.sources.feature_files import write_features
from spendrisk.sources.versions import new_version, publish


def score_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all active users' features, then score the saved table and publish anomaly scores."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    features_path = _save_features(dataset, output)
    scores_path = f"{output}/anomaly_scores"
    return score.score_features(
        spark, features_path, dataset.models_path, scores_path, CURRENT_MODEL
    )


def publish_assessment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Save features and profiles, then use them to publish loan decisions with explanations."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    files = export_raw_files(
        spark, f"{output}/user_export", users=dataset.raw("user_profiles")
    )
    input_paths = (_save_features(dataset, output), dataset.models_path, files.users)
    path = f"{output}/portfolio_assessment"
    return score.publish_assessment(
        spark, *input_paths, path, threshold, CURRENT_MODEL
    ).selectExpr(
        "* EXCEPT (path_length, feature_values, base_value, shap_values)",
        "base_value",
        "shap_values",
    )


def look_up_clients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Look up the requested clients in a new assessment, and publish the unmatched IDs."""
    validate_threshold(threshold)
    output = resolve_output_folder(spark, output)
    requests_df = Lender(spark, data_dir).raw("score_requests")
    publish_assessment(spark, data_dir, output)
    result = lookup.lookup_clients(
        spark, f"{output}/portfolio_assessment", requests_df, threshold
    )
    publish(result.missing, f"{output}/unassessed_clients")
    return result.found


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's percentile risk score before and after behavioural discounts."""
    dataset = Lender(spark, data_dir)
    return dataset.risk_scores(dataset.model()).rows.selectExpr(
        "client_id", "base_score", "discount", "adjusted_score", "final_score"
    )


def risk_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish each user's final score, loan decision, risk band, discount reasons and profile."""
    validate_threshold(threshold)
    dataset = Lender(spark, data_dir)
    decisions = risk.with_decisions(
        dataset.risk_scores(dataset.model()).rows, threshold
    )
    path = f"{resolve_output_folder(spark, output)}/risk_profiles"
    return publish(
        risk.build_risk_profiles(decisions, dataset.profiles()),
        path,
        threshold=threshold,
    )


def score_adjustments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an audit record for every discounted score."""
    dataset = Lender(spark, data_dir)
    audit_df = risk.build_adjustment_audit(dataset.risk_scores(dataset.model()).rows)
    return publish(
        audit_df, f"{resolve_output_folder(spark, output)}/score_adjustments"
    )


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response to each score request using that request's threshold.

    All active users are ranked, but explanations are computed only for the requested clients.
    """
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    users = dataset.raw("user_profiles")
    requests_df = dataset.raw("score_requests")
    scores = dataset.risk_scores(model)
    requested_scores = scores.rows.join(
        requests_df.select("client_id").distinct(), "client_id"
    )
    assessments = explanations.explain(
        requested_scores, model, scores.n_rows
    ).selectExpr(
        "client_id",
        "final_score",
        f"{explanations.top_feature_sql(explanations.ORDER_BY_IMPACT)} AS top_feature",
    )
    client_lookup = requests.build_client_lookup(users, assessments)
    responses = requests.build_responses(
        requests.deduplicate_requests(requests_df), client_lookup, users.count()
    )
    return responses.selectExpr("* EXCEPT (top_feature)", "top_feature")


def client_profile_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's age, income, debt and home location for display."""
    return risk.format_profile_cards(Lender(spark, data_dir).profiles())


def upsert_risk_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline: date = BASELINE_DATE,
) -> DataFrame:
    """Store the decisions as of `baseline`, then upsert the current run and record the changes.

    A run is identified by its input fingerprint, so rerunning with unchanged inputs is idempotent.
    """
    dataset = Lender(spark, data_dir)
    input_fingerprint = dataset.fingerprint(
        "card_transactions", "user_profiles", "saved_models"
    )
    scores = risk.with_risk_scores(dataset.anomaly_scores_then_and_now(baseline))
    decisions = scores.transform(risk.with_decisions)
    runs = decisions.select("client_id", "final_score", "decision").stored()
    table = DecisionTable(spark, f"{resolve_output_folder(spark, output)}/decisions")
    table.merge(str(baseline), runs.only(str(baseline)).rows)
    table.merge(f"inputs {input_fingerprint}", runs.only(DEFAULT_COHORT).rows)
    return table.read()


def _save_features(dataset: Lender, output: str) -> str:
    with new_version(dataset.spark, f"{output}/scored_features") as version:
        write_features(dataset.model_features(dataset.centroids()).rows, version.folder)
    return version.folder
