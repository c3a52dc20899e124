"""Compute anomaly scores from features, then derive risk scores and loan decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk import config
from spendrisk.functions import formatting, scoring
from spendrisk.functions.sql_text import round_for_comparison
from spendrisk.model import AnomalyModel
from spendrisk.operators.cleaning import get_reported_profiles
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.forest import with_anomaly_scores
from spendrisk.operators.geo import with_geo_cluster
from spendrisk.operators.scaling import with_point

_DISCIPLINE_CUTOFF_COLUMNS = {"discipline_cut": "financial_discipline_score"}


def score(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Scale the 16 features into the `point` vector and add the model's anomaly scores."""
    return with_anomaly_scores(with_point(features, model.scaler), model.forest)


def locate_and_score(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Assign `geo_cluster` from coordinates using the model's centroids, then score the rows."""
    return score(with_geo_cluster(features, model.centroids), model)


def with_discipline_cutoff(features: Cohorts) -> Cohorts:
    """Add `discipline_cut`, the per-cohort score threshold for the discipline discount."""
    with_cutoff = features.with_quantiles(
        _DISCIPLINE_CUTOFF_COLUMNS, [config.HIGH_DISCIPLINE_QUANTILE]
    )
    return with_cutoff.with_columns({"discipline_cut": F.expr("discipline_cut[0]")})


def with_discounts(features: DataFrame) -> DataFrame:
    """Add the risk `discount` for healthy financial behavior and the `reasons` for it."""
    return features.withColumns(
        {"discount": scoring.discount(), "reasons": scoring.discount_reasons()}
    )


def with_final_score(discounted: DataFrame) -> DataFrame:
    """Add `adjusted_score` and `final_score`, derived from `base_score` and `discount`."""
    adjusted_score = scoring.adjusted_score("base_score", "discount")
    final_score = scoring.final_score("adjusted_score")
    return discounted.withColumn("adjusted_score", adjusted_score).withColumn(
        "final_score", final_score
    )


def with_risk_scores(scored: Cohorts) -> Cohorts:
    """Rank `raw_score` within each cohort and apply the discounts.

    The model treats every outlier as risky, including unusually healthy clients, and the discounts
    correct for that. A client's score is relative to the cohort they are ranked in.
    """
    materialized = scored.drop("point").stored_if_large()
    ranked = materialized.with_position_and_quantiles(
        "place",
        round_for_comparison("raw_score"),
        _DISCIPLINE_CUTOFF_COLUMNS,
        [config.HIGH_DISCIPLINE_QUANTILE],
    )
    base_scores = ranked.with_columns(
        {
            "discipline_cut": F.expr("discipline_cut[0]"),
            "base_score": scoring.base_score("place"),
        }
    ).drop("place")
    return base_scores.transform(with_discounts).transform(with_final_score)


def with_scores_per_model(features: Cohorts, models: Sequence[AnomalyModel]) -> Cohorts:
    """Score the same features with each model, adding `raw_score_<i>` and `final_score_<i>`."""
    scored_df = with_discipline_cutoff(features).transform(with_discounts).rows
    for i, model in enumerate(models):
        scored_df = locate_and_score(scored_df, model).withColumnRenamed(
            "raw_score", f"raw_score_{i}"
        )
    raw_score_cols = [f"raw_score_{i}" for i in range(len(models))]
    projected = Cohorts(scored_df, features.n_rows).select(
        "client_id", "discount", *raw_score_cols
    )
    positions = {
        f"position_{i}": round_for_comparison(col)
        for i, col in enumerate(raw_score_cols)
    }
    ranked_df = projected.stored_if_large().with_positions(positions).rows
    for i, position_col in enumerate(positions):
        ranked_df = with_final_score(
            ranked_df.withColumn("base_score", scoring.base_score(position_col))
        )
        ranked_df = ranked_df.withColumnRenamed("final_score", f"final_score_{i}")
    return Cohorts(
        ranked_df.drop("base_score", "adjusted_score", *positions), features.n_rows
    )


def with_decisions(
    scores: DataFrame, threshold: int = config.DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the loan `decision` for the given threshold and the `risk_band`."""
    config.validate_threshold(threshold)
    return scores.withColumns(
        {
            "decision": scoring.decision("final_score", threshold),
            "risk_band": scoring.risk_band("final_score"),
        }
    )


def build_risk_profiles(decisions_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join each client's score and decision to their self-reported profile."""
    results_df = decisions_df.selectExpr(
        "client_id", "final_score", "decision", "risk_band", "reasons"
    )
    return results_df.join(get_reported_profiles(profiles_df), "client_id")


def format_profile_cards(profiles_df: DataFrame) -> DataFrame:
    """Format each profile's age, income, debt and home coordinates for display."""
    return get_reported_profiles(profiles_df).select(
        "client_id",
        formatting.format_age("current_age").alias("age"),
        formatting.format_dollars("yearly_income").alias("yearly_income"),
        formatting.format_dollars("total_debt").alias("total_debt"),
        formatting.format_coordinates("latitude", "longitude").alias("coordinates"),
    )


def build_adjustment_audit(scores: DataFrame) -> DataFrame:
    """Return an audit record for each discounted score, rounded to whole points but not clipped."""
    return scores.filter("discount > 0").select(
        "client_id",
        scoring.round_score("base_score").alias("base_score"),
        scoring.round_score("adjusted_score").alias("adjusted_score"),
        F.expr("array_join(reasons, ', ') AS reasons"),
    )
