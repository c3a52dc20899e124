"""Cheaper, approximate versions of the exact reports for very large portfolios."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import BEHAVIORAL_FEATURES, SEED
from spendrisk.functions.sql_text import double, stack, string, uniform
from spendrisk.operators import explanations, risk, sketches
from spendrisk.plans.lender import Lender
from spendrisk.session import resolve_output_folder
from spendrisk.sources.models import create_small_df
from spendrisk.sources.versions import publish


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, upper quartile and tails of every behavioral feature in one pass."""
    unpivot_expr = stack(
        ((string(name), f"double({name})") for name in BEHAVIORAL_FEATURES),
        "feature",
        "value",
    )
    values_df = Lender(spark, data_dir).features().rows.selectExpr(unpivot_expr)
    return sketches.estimate_quantiles(values_df, "feature", "value").selectExpr(
        "feature", "percent", "n AS n_values", "estimate AS value"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles for each merchant category."""
    transactions_df = Lender(spark, data_dir).transactions()
    return sketches.estimate_quantiles(transactions_df, "mcc", "amount").selectExpr(
        "mcc", "percent", "n AS n_transactions", "estimate AS amount"
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of active, distressed and gambling clients."""
    return sketches.estimate_active_clients(Lender(spark, data_dir).transactions())


def approx_base_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate risk scores from a published quantile summary instead of an exact ranking."""
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    features = risk.with_discipline_cutoff(dataset.model_features(model.centroids))
    scored = features.transform(risk.with_discounts).transform(risk.score, model)
    scored = (
        scored.select("client_id", "raw_score", "discount").stored().rows.drop("cohort")
    )

    summary = sketches.summarize_scores(scored)
    summary_df = create_small_df(
        spark, list(enumerate(summary)), "position int, raw_score double"
    )
    publish(summary_df, f"{resolve_output_folder(spark, output)}/score_summary")
    estimated_df = sketches.with_approximate_base_score(scored, summary)
    return risk.with_final_score(estimated_df).drop("adjusted_score")


def approx_feature_importance(
    spark: SparkSession, data_dir: str, sample_size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Estimate each feature's mean absolute Shapley value from about `sample_size` random users."""
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    features = dataset.model_features(model.centroids)
    sample_fraction = sample_size / max(1, features.n_rows)
    uniform_expr = uniform(f"{seed}L", string("explain"), "client_id")
    sample_df = features.rows.filter(f"{uniform_expr} < {double(sample_fraction)}")
    explained_df = explanations.explain(
        sample_df, model, min(features.n_rows, sample_size)
    )
    return explanations.compute_mean_impact(explained_df).selectExpr(
        "feature", f"{features.n_rows}L AS n_clients", "n_explained", "mean_abs_shap"
    )
