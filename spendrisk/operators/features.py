"""The fifteen behavioural features derived from each client's transaction history and profile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk import config
from spendrisk.functions import finance
from spendrisk.functions.sql_text import (
    clip_to_range,
    round_for_comparison,
    cents_to_dollars,
    safe_denominator,
    full_days_between,
)
from spendrisk.operators.activity import cast_cents_to_double
from spendrisk.operators.cleaning import impute_income_and_debt
from spendrisk.operators.cohorts import Cohorts

# Profile columns required to compute the features.
PROFILE_INPUTS = ("client_id", "current_age", "yearly_income", "total_debt")

# Percentile ranks used by the discipline score and the financial cushion score.
DISCIPLINE_RANKS = {
    "cv_rank": round_for_comparison("spending_cv"),
    "wants_rank": round_for_comparison("wants_spend_ratio"),
}
FINANCIAL_BUFFER_RANKS = {"income_rank": "yearly_income", "debt_rank": "total_debt"}


def client_table(
    histories: DataFrame, profiles: DataFrame, carry: Sequence[str] = ()
) -> Cohorts:
    """Join histories to profiles and impute income and debt among those active clients.

    The join is materialized here, so downstream steps never rescan the transactions.
    `carry` lists additional profile columns to pass through.
    """
    profile_inputs_df = profiles.selectExpr(*dict.fromkeys((*PROFILE_INPUTS, *carry)))
    clients = Cohorts.of(
        cast_cents_to_double(histories).join(profile_inputs_df, "client_id")
    ).stored_if_large()
    return impute_income_and_debt(clients, "yearly_income")


def with_spending(totals: DataFrame) -> DataFrame:
    """Add the spend amounts and category ratios that depend only on a client's own totals."""
    return totals.withColumns(
        {
            "txn_sum": F.expr(cents_to_dollars("net_cents")),
            "txn_mean": F.expr(f"{cents_to_dollars('net_cents')} / txn_count"),
            "txn_max": F.expr(cents_to_dollars("max_cents")),
            "gambling_spend_ratio": finance.spend_ratio("gambling_cents", "net_cents"),
            "wants_spend_ratio": finance.spend_ratio("wants_cents", "net_cents"),
            "activity_years": finance.activity_years("first_txn_time", "last_txn_time"),
        }
    )


def with_financial_health(clients: DataFrame) -> DataFrame:
    """Add the debt-to-income ratio, estimated savings rate, and debt-free and high-saver flags."""
    health_cols = {
        "dti_ratio": finance.dti_ratio("total_debt", "yearly_income"),
        "estimated_savings_rate": finance.savings_rate(
            "yearly_income", "activity_years", "txn_sum"
        ),
        "is_debt_free": finance.is_debt_free("total_debt"),
    }
    is_high_saver = finance.is_high_saver("estimated_savings_rate")
    return clients.withColumns(health_cols).withColumn(
        "high_savings_behavior", is_high_saver
    )


def with_cohort_time_stats(clients: Cohorts) -> Cohorts:
    """Add the cohort's latest transaction time and the number of months in which it was active."""
    cohort_stats_df = (
        clients.rows.selectExpr("cohort", "last_txn_time", "explode(months) AS month")
        .groupBy("cohort")
        .agg(
            F.expr("bigint(size(collect_set(month))) AS cohort_months"),
            F.expr("unix_micros(max(last_txn_time)) AS cohort_last_time"),
        )
    )
    with_active_months = clients.with_columns(
        {"active_months": F.expr("size(months)")}
    ).drop("months")
    timestamp_cols = {"cohort_last_time": F.timestamp_micros("cohort_last_time")}
    return with_active_months.with_summary(cohort_stats_df).with_columns(timestamp_cols)


def with_stability(clients: DataFrame) -> DataFrame:
    """Add the mean, standard deviation and coefficient of variation of monthly spend.

    A month in which only other clients in the cohort were active counts as zero spend. These zeros
    are pooled with the client's active months in closed form, avoiding a client-by-month matrix.
    """
    total_spend = cents_to_dollars("dated_cents")
    inactive_share = "(cohort_months - active_months) / cohort_months"
    sum_of_squares = f"active_months * monthly_variance + {inactive_share} * {total_spend} * {total_spend} / active_months"
    monthly_stats = {
        "monthly_mean": F.expr(f"{total_spend} / cohort_months"),
        "monthly_std": F.expr(
            f"if(active_months > 0, sqrt(try_divide({sum_of_squares}, cohort_months - 1)), NULL)"
        ),
    }
    spending_cv = F.expr(f"monthly_std / {safe_denominator('monthly_mean')} + 0D")
    return clients.withColumns(monthly_stats).withColumn("spending_cv", spending_cv)


def with_timing(clients: DataFrame) -> DataFrame:
    """Add the mean gap between transactions, and recency relative to the cohort's latest one."""
    return clients.selectExpr(
        "*",
        "try_divide(coalesce(gap_days, 0), dated_count - 1) AS txn_regularity_days",
        f"{full_days_between('last_txn_time', 'cohort_last_time')} AS days_since_last_txn",
    )


def with_percentile_ranks(clients: Cohorts, value_exprs: dict[str, str]) -> Cohorts:
    """Add each value's percentile rank in (0, 1] among its cohort's non-null values."""
    rank_cols = {name: finance.percentile_rank(name) for name in value_exprs}
    return clients.with_positions(value_exprs).with_columns(rank_cols)


def with_discipline(ranked: DataFrame) -> DataFrame:
    """Add the discipline score, which is high for stable spending with a low discretionary share."""
    return ranked.selectExpr(
        "*", "1 - (cv_rank + wants_rank) / 2 AS financial_discipline_score"
    )


def with_age_cushion(ranked: DataFrame) -> DataFrame:
    """Add age risk, reduced where the client's income rank exceeds their debt rank."""
    component_cols = {
        "age_risk_factor": finance.age_risk_factor("current_age"),
        "financial_cushion_score": F.expr("income_rank - debt_rank"),
    }
    interaction_expr = (
        "age_risk_factor / (financial_cushion_score + 1) AS age_cushion_interaction"
    )
    return ranked.withColumns(component_cols).selectExpr("*", interaction_expr)


def winsorize(
    clients: Cohorts, columns: Sequence[str], low: float, high: float
) -> Cohorts:
    """Clip columns to the exact `low` and `high` quantiles of their cohort."""
    bounds = {f"{name}_bounds": name for name in columns}
    clipped_cols = {
        c: F.expr(clip_to_range(c, f"{c}_bounds[0]", f"{c}_bounds[1]")) for c in columns
    }
    return (
        clients.with_quantiles(bounds, (low, high))
        .with_columns(clipped_cols)
        .drop(*bounds)
    )


def behavioral_features(clients: Cohorts, carry: Sequence[str] = ()) -> Cohorts:
    """Return `client_id`, the features and `carry` from histories joined to imputed profiles.

    Ratios and ranks use raw values. Nulls are then filled with 0, long-tailed features are
    log-transformed and three are winsorized; the filled zeros count towards the clipping quantiles.
    """
    rank_based_features = ("financial_discipline_score", "age_cushion_interaction")
    rank_inputs = (*PROFILE_INPUTS, "wants_spend_ratio")
    base_feature_names = (
        name for name in config.BEHAVIORAL_FEATURES if name not in rank_based_features
    )
    base_features = (
        with_cohort_time_stats(clients)
        .transform(with_spending)
        .transform(with_financial_health)
        .transform(with_stability)
        .transform(with_timing)
        .select(*dict.fromkeys((*rank_inputs, *base_feature_names, *carry)))
    )
    transformed_cols = {
        name: (
            finance.log_scaled
            if name in config.LOG_TRANSFORMED_FEATURES
            else finance.zero_filled
        )(name)
        for name in config.BEHAVIORAL_FEATURES
    }
    features = (
        with_percentile_ranks(base_features, DISCIPLINE_RANKS | FINANCIAL_BUFFER_RANKS)
        .transform(with_discipline)
        .transform(with_age_cushion)
        .select("client_id", *config.BEHAVIORAL_FEATURES, *carry)
        .with_columns(transformed_cols)
        .stored_if_large()
    )
    return winsorize(features, config.CLIPPED_FEATURES, *config.CLIP_QUANTILES).spread()


def with_extended_features(features: DataFrame) -> DataFrame:
    """Add two descriptive features that are not model inputs."""
    return features.selectExpr(
        "*",
        "int(distress_txn_count > 0 OR gambling_spend_ratio > 0) AS high_risk_behavior_flag",
        "estimated_savings_rate * financial_discipline_score + 0D AS savings_x_discipline",
    )
