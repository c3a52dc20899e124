"""Client spending reports by amount, time and category. Most do not require a user profile."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.functions.sql_text import (
    IS_DISTRESS,
    IS_GAMBLING,
    array,
    cents_to_dollars,
    string,
)
from spendrisk.operators import activity, cleaning, trends
from spendrisk.operators.features import with_spending
from spendrisk.operators.point_in_time import aggregate_as_of_request
from spendrisk.operators.requests import deduplicate_requests
from spendrisk.plans.lender import Lender
from spendrisk.session import resolve_output_folder
from spendrisk.sources.versions import publish


def txn_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, count and maximum of each client's signed transaction amounts."""
    totals = with_spending(
        activity.aggregate_transactions(Lender(spark, data_dir).transactions())
    )
    return totals.selectExpr("client_id", "txn_sum", "txn_mean", "txn_count", "txn_max")


def category_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-client distress transaction counts and gambling and discretionary ratios."""
    totals = with_spending(
        activity.aggregate_transactions(Lender(spark, data_dir).transactions())
    )
    return totals.selectExpr(
        "client_id", "distress_txn_count", "gambling_spend_ratio", "wants_spend_ratio"
    )


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distress and gambling transactions as supporting evidence for the risk signals."""
    dataset = Lender(spark, data_dir)
    is_flagged = f"client_id IS NOT NULL AND ({IS_DISTRESS} OR {IS_GAMBLING})"
    flagged_df = dataset.transactions().filter(is_flagged)
    return cleaning.with_category_description(
        flagged_df, dataset.raw("mcc_codes")
    ).selectExpr(
        "id",
        "client_id",
        "transaction_time",
        "amount",
        "mcc",
        "mcc_description",
        f"if({IS_DISTRESS}, 'distress', 'gambling') AS signal",
    )


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net spend per client and calendar month."""
    monthly_totals = Lender(spark, data_dir).dated_months()
    return monthly_totals.selectExpr(
        "client_id", "month", f"{cents_to_dollars('net_cents')} AS spend"
    )


def monthly_spend_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the zero-filled client-by-month pivot table, and return each row as an array."""
    dataset = Lender(spark, data_dir)
    pivoted_df, months = trends.pivot_monthly_spend(
        dataset.only_known(dataset.dated_months())
    )
    return publish(
        pivoted_df, f"{resolve_output_folder(spark, output)}/monthly_spend_matrix"
    ).selectExpr(
        "client_id",
        f"cast({array(map(string, months))} AS array<string>) AS months",
        f"cast({array(f'`{month}`' for month in months)} AS array<double>) AS spend",
    )


def txn_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated transaction with the whole days since the client's previous transaction."""
    return activity.compute_transaction_gaps(Lender(spark, data_dir).transactions())


def client_spending_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net spend, spend share and rank per client and merchant category."""
    dataset = Lender(spark, data_dir)
    spending_mix = trends.compute_spending_mix(dataset.transactions())
    return cleaning.with_category_description(
        spending_mix, dataset.raw("mcc_codes")
    ).selectExpr(
        "client_id",
        "mcc",
        "mcc_description",
        "* EXCEPT (client_id, mcc, mcc_description)",
    )


def spending_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of each client's monthly spend."""
    return trends.compute_spend_slopes(Lender(spark, data_dir).dated_months())


def spending_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's seasonal index for every month of the year with spend."""
    return trends.compute_seasonality(Lender(spark, data_dir).dated_months())


def lifestyle_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients whose discretionary spend grew over the last year and outpaced total spend."""
    return trends.detect_lifestyle_inflation(Lender(spark, data_dir).dated_months())


def request_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time aggregates of the client's transactions as of each score request."""
    dataset = Lender(spark, data_dir)
    return aggregate_as_of_request(
        deduplicate_requests(dataset.raw("score_requests")), dataset.transactions()
    )
