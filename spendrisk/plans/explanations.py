"""Reports that explain the current model's scores using exact Shapley values."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import BEHAVIORAL_FEATURES, DEFAULT_THRESHOLD, validate_threshold
from spendrisk.operators import explanations, portfolio
from spendrisk.operators.joins import join_lookup
from spendrisk.plans.lender import Lender
from spendrisk.session import resolve_output_folder
from spendrisk.sources.versions import publish


def explain_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each user's 16 Shapley values alongside their unscaled feature values."""
    # Sort within partitions so that lookups by client_id can skip most Parquet pages.
    explained_df = _compute_explanations(Lender(spark, data_dir)).sortWithinPartitions(
        "client_id"
    )
    path = f"{resolve_output_folder(spark, output)}/attributions"
    return publish(explanations.explode_attributions(explained_df), path)


def top_risk_drivers(spark: SparkSession, data_dir: str, n_rows: int = 8) -> DataFrame:
    """Return each user's SHAP waterfall: the top `n_rows - 1` features and a row for the rest."""
    return explanations.build_waterfall(
        _compute_explanations(Lender(spark, data_dir)), n_rows
    )


def global_feature_importance(
    spark: SparkSession, data_dir: str, top: int = 12
) -> DataFrame:
    """Return the features with the largest mean absolute Shapley value across all users."""
    return explanations.get_top_features(
        _compute_explanations(Lender(spark, data_dir)), top
    )


def good_outliers(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return healthy outliers accepted only due to discounts, with their most anomalous feature."""
    validate_threshold(threshold)
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    scores = dataset.risk_scores(model)
    accepted_df = portfolio.filter_accepted_due_to_discounts(scores.rows, threshold)
    return explanations.explain(accepted_df, model, scores.n_rows).selectExpr(
        "client_id",
        "undiscounted_score",
        "final_score",
        "reasons",
        f"{explanations.top_feature_sql(explanations.ORDER_BY_RISK)} AS most_unusual_feature",
    )


def rejection_reasons(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the top three risk features for each rejected user, with their cohort medians."""
    validate_threshold(threshold)
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    scores = dataset.risk_scores(model).stored()
    rejected_df = scores.rows.filter(f"final_score >= {threshold}")
    reasons_df = explanations.get_top_risk_features(
        explanations.explain(rejected_df, model, scores.n_rows)
    )
    medians_df = scores.quantiles(
        {name: name for name in BEHAVIORAL_FEATURES}, [0.5]
    ).selectExpr("name AS feature", "quantiles[0] AS cohort_median")
    joined_df = join_lookup(
        reasons_df, medians_df, ["feature"], "left", len(BEHAVIORAL_FEATURES)
    )
    return joined_df.selectExpr(*reasons_df.columns, "cohort_median")


def _compute_explanations(dataset: Lender) -> DataFrame:
    model = dataset.model()
    features = dataset.model_features(model.centroids)
    return explanations.explain(features.rows, model, features.n_rows)
