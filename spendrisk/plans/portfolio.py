"""Portfolio-level reports on lending policy impact and risk distribution."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import DEFAULT_THRESHOLD, validate_threshold
from spendrisk.operators import cleaning, portfolio, risk
from spendrisk.plans.lender import Lender


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approvals and approved users' debt at each threshold from 0 to 100."""
    dataset = Lender(spark, data_dir)
    return portfolio.sweep_thresholds(
        dataset.risk_scores(dataset.model(), "total_debt").rows
    )


def regional_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk bands, rejections, median income and debt per geographic cluster."""
    dataset = Lender(spark, data_dir)
    scores = dataset.risk_scores(dataset.model(), "yearly_income", "total_debt")
    return portfolio.summarize_by_region(scores.transform(risk.with_decisions))


def approval_by_age(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare approval rates by age group, since age risk penalizes younger and older users."""
    validate_threshold(threshold)
    dataset = Lender(spark, data_dir)
    scores = dataset.risk_scores(dataset.model(), "current_age").rows
    return portfolio.compute_approval_rates_by_age(
        risk.with_decisions(scores, threshold)
    )


def discount_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each discount rule's impact by rescoring the portfolio without it."""
    dataset = Lender(spark, data_dir)
    return portfolio.compute_discount_impact(dataset.risk_scores(dataset.model()).rows)


def category_spend_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by risk band and merchant category."""
    dataset = Lender(spark, data_dir)
    decisions = dataset.risk_scores(dataset.model()).transform(risk.with_decisions)
    bands = decisions.select("client_id", "risk_band").stored().rows.drop("cohort")
    spend = portfolio.aggregate_spend_by_band(dataset.transactions(), bands)
    return cleaning.with_category_description(
        spend, dataset.raw("mcc_codes")
    ).selectExpr(
        "risk_band",
        "mcc",
        "mcc_description",
        "* EXCEPT (risk_band, mcc, mcc_description)",
    )
