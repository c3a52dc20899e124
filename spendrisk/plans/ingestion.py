"""Ingest, validate and reconcile the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_SETTINGS, Settings
from spendrisk.jobs import prepare
from spendrisk.jobs.quarantine import quarantine
from spendrisk.operators import cleaning, validation
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.joins import join_lookup
from spendrisk.operators.split import TEST, TRAIN, split_cohorts
from spendrisk.plans.lender import Lender
from spendrisk.session import resolve_output_folder
from spendrisk.sources.holdout import read_holdout_ids, write_holdout_ids
from spendrisk.sources.mutable_tables import PartitionedTable
from spendrisk.sources.versions import new_version, publish


def prepare_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Export transactions as CSV and the MCC lookup as JSON, then load them into a typed table."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    files = prepare.export_raw_files(
        spark,
        f"{output}/transaction_export",
        transactions=dataset.raw("card_transactions"),
        categories=dataset.raw("mcc_codes"),
    )
    prepared = prepare.prepare_transactions(
        spark, files, f"{output}/prepared_transactions", strict
    )
    return prepared.drop("merchant_id", "loaded_at")


def prepare_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export profiles as CSV, then load active users with parsed amounts and imputed incomes."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    users = dataset.raw("user_profiles")
    files = prepare.export_raw_files(spark, f"{output}/user_export", users=users)
    transactions = dataset.raw("card_transactions")
    return prepare.prepare_users(spark, files, transactions, f"{output}/prepared_users")


def validate_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine transactions that would be dropped, zeroed or double-counted, with reasons."""
    dataset = Lender(spark, data_dir)
    raw_df = dataset.raw("card_transactions")
    users = dataset.raw("user_profiles")
    categories = dataset.raw("mcc_codes")
    checked_df = validation.check_transactions(raw_df, users, categories)
    path = f"{resolve_output_folder(spark, output)}/transaction_quarantine"
    quarantined_df = quarantine(
        checked_df, validation.TRANSACTION_CHECKS, raw_df.count(), path
    )
    return quarantined_df.selectExpr("id", "client_id", "date", "amount", "problems")


def validate_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report profiles that will be excluded, need imputation or have no usable location."""
    dataset = Lender(spark, data_dir)
    raw_df = dataset.raw("user_profiles")
    checked_df = validation.check_profiles(raw_df, dataset.raw("card_transactions"))
    path = f"{resolve_output_folder(spark, output)}/profile_quarantine"
    quarantined_df = quarantine(
        checked_df, validation.PROFILE_CHECKS, raw_df.count(), path
    )
    return quarantined_df.selectExpr("id AS client_id", "problems")


def category_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the category lookup with the codes used in transactions."""
    dataset = Lender(spark, data_dir)
    return validation.compute_category_coverage(
        dataset.transactions(), dataset.raw("mcc_codes")
    )


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients, rows and dollars included in and excluded from the features."""
    dataset = Lender(spark, data_dir)
    return validation.count_populations(
        dataset.transactions(), dataset.raw("user_profiles")
    )


def split_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split active users into train and holdout cohorts, and save the holdout IDs."""
    clients = Cohorts.of(Lender(spark, data_dir).active_profiles().select("client_id"))
    holdout_df = split_cohorts(clients, settings).only(TEST).rows
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/holdout_ids"
    ) as version:
        write_holdout_ids(holdout_df, version.folder)
    saved_ids = read_holdout_ids(spark, version.folder).selectExpr(
        "*", f"'{TEST}' AS cohort"
    )
    return (
        clients.rows.drop("cohort")
        .join(saved_ids, "client_id", "left")
        .fillna({"cohort": TRAIN})
    )


def cohort_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write transactions partitioned by their client's cohort (train or holdout)."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    raw_df = dataset.raw("card_transactions")
    clients = Cohorts.of(dataset.only_known(raw_df.groupBy("client_id").count()))
    split_df = split_cohorts(clients, settings).rows
    joined_df = join_lookup(
        raw_df, split_df.drop("count"), ["client_id"], "inner", clients.n_rows
    )

    table = PartitionedTable(spark, f"{output}/cohort_transactions", "cohort")
    columns = ("id", "client_id", "transaction_time", "amount", "mcc", "cohort")
    table.replace(
        cleaning.clean_transactions(joined_df).selectExpr(*columns), (TRAIN, TEST)
    )
    counts = split_df.groupBy("cohort").agg(
        F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_clients")
    )
    publish(counts, f"{output}/cohort_counts")
    return table.read()
