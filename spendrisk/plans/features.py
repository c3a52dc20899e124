"""Behavioural feature pipelines for active users: the full set and individual feature groups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import BEHAVIORAL_FEATURES, REPORTED_PERCENTILES
from spendrisk.jobs.backfill import backfill_features
from spendrisk.jobs.refresh import FeatureStore, load_sizes
from spendrisk.operators import activity, cleaning, features
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.correlation import compute_correlations
from spendrisk.plans.lender import Lender
from spendrisk.session import materialize, resolve_output_folder
from spendrisk.sources.feature_files import read_features, write_features
from spendrisk.sources.versions import new_version

# Load-date boundaries: the initial load ends at the first, and an increment starts at each.
INCREMENT_STARTS = (date(2024, 12, 1), date(2025, 1, 1))


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 behavioural features for all active users as a single cohort."""
    return Lender(spark, data_dir).features().rows.drop("cohort")


def model_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the 16 model features as CSV with a header, then read the export back."""
    dataset = Lender(spark, data_dir)
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/model_features"
    ) as version:
        write_features(
            dataset.model_features(dataset.centroids()).rows, version.folder, "csv"
        )
    return read_features(spark, version.folder, "csv")


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk flag and savings-discipline interaction, both unused by the model."""
    extended_df = features.with_extended_features(
        Lender(spark, data_dir).features().rows
    )
    return extended_df.selectExpr(
        "client_id", "high_risk_behavior_flag", "savings_x_discipline"
    )


def spending_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation (CV) of each user's monthly spend."""
    stability = _compute_stability_features(Lender(spark, data_dir))
    return stability.rows.selectExpr(
        "client_id", "monthly_mean", "monthly_std", "spending_cv"
    )


def financial_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by spending CV and discretionary spend ratio, and derive the discipline score."""
    stability = _compute_stability_features(
        Lender(spark, data_dir), "wants_spend_ratio"
    )
    ranked = features.with_percentile_ranks(stability, features.DISCIPLINE_RANKS)
    return features.with_discipline(ranked.rows).selectExpr(
        "client_id", "cv_rank", "wants_rank", "financial_discipline_score"
    )


def activity_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's transaction regularity, recency and years of activity."""
    dataset = Lender(spark, data_dir)
    histories = features.with_spending(dataset.histories()).selectExpr(
        "client_id",
        "months",
        "dated_count",
        "gap_days",
        "last_txn_time",
        "activity_years",
    )
    clients = features.with_cohort_time_stats(Cohorts.of(dataset.only_known(histories)))
    return features.with_timing(clients.rows).selectExpr(
        "client_id", "txn_regularity_days", "days_since_last_txn", "activity_years"
    )


def financial_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's debt-to-income ratio, estimated savings rate and related flags."""
    dataset = Lender(spark, data_dir)
    totals = features.with_spending(
        activity.aggregate_transactions(dataset.transactions())
    )
    totals = totals.selectExpr("client_id", "txn_sum", "activity_years")
    clients = features.client_table(totals, dataset.profiles())
    return features.with_financial_health(clients.rows).selectExpr(
        "client_id",
        "dti_ratio",
        "estimated_savings_rate",
        "is_debt_free",
        "high_savings_behavior",
    )


def age_cushion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age risk, financial cushion (income rank minus debt rank) and their interaction."""
    dataset = Lender(spark, data_dir)
    active_ids = cleaning.get_active_client_ids(dataset.raw("card_transactions"))
    clients = features.client_table(active_ids, dataset.profiles())
    ranked = features.with_percentile_ranks(clients, features.FINANCIAL_BUFFER_RANKS)
    return features.with_age_cushion(ranked.rows).selectExpr(
        "client_id",
        "age_risk_factor",
        "financial_cushion_score",
        "age_cushion_interaction",
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st, 50th, 75th and 99th percentiles of each behavioural feature."""
    feature_exprs = {name: name for name in BEHAVIORAL_FEATURES}
    probabilities = [percent / 100 for percent in REPORTED_PERCENTILES]
    quantiles = (
        Lender(spark, data_dir).features().quantiles(feature_exprs, probabilities)
    )
    columns = (
        f"quantiles[{i}] AS p{percent:02d}"
        for i, percent in enumerate(REPORTED_PERCENTILES)
    )
    return quantiles.selectExpr("name AS feature", *columns)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations to detect redundant features."""
    return compute_correlations(Lender(spark, data_dir).features(), BEHAVIORAL_FEATURES)


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill features as of each past quarter end, or only as of `dates` if given."""
    dataset = Lender(spark, data_dir)
    history_path = f"{resolve_output_folder(spark, output)}/feature_history"
    return backfill_features(
        dataset.transactions(), dataset.profiles(), history_path, dates
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    increment_starts: Sequence[date] = INCREMENT_STARTS,
) -> DataFrame:
    """Build the feature store from the initial loads, then merge in each later increment.

    Rerunning with the same `output` merges only the loads that are new or have gained rows.
    """
    dataset = Lender(spark, data_dir)
    store = FeatureStore(spark, f"{resolve_output_folder(spark, output)}/feature_store")
    transactions = dataset.transactions()
    profiles = dataset.profiles()
    loads = materialize(load_sizes(transactions))
    for start in sorted(increment_starts):
        earlier_loads = loads.filter(f"loaded_at < '{start}'")
        store.catch_up(
            transactions.filter(f"loaded_at < '{start}'"), profiles, earlier_loads
        )
    store.catch_up(transactions, profiles, loads)
    return store.read()


def _compute_stability_features(dataset: Lender, *carry: str) -> Cohorts:
    """Compute monthly spend stability, skipping daily aggregation as no gaps are needed."""
    monthly_totals = activity.aggregate_monthly(dataset.transactions()).repartition(
        "client_id"
    )
    # Sum in calendar order so clients with equal monthly totals get bit-identical variances.
    histories = activity.histories(
        monthly_totals.sortWithinPartitions("client_id", "month")
    )
    histories = features.with_spending(histories).selectExpr(
        "client_id",
        "months",
        "dated_cents",
        "monthly_variance",
        "last_txn_time",
        *carry,
    )
    clients = features.with_cohort_time_stats(Cohorts.of(dataset.only_known(histories)))
    return clients.transform(features.with_stability)
