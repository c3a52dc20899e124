"""Export the input tables as raw files, and load raw files into typed tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendrisk.operators import cleaning
from spendrisk.operators.cohorts import Cohorts
from spendrisk.sources import raw_files
from spendrisk.sources.raw_files import RawFiles
from spendrisk.sources.versions import new_version, publish, write_parquet

log = logging.getLogger(__name__)


def export_raw_files(
    spark: SparkSession,
    output: str,
    transactions: DataFrame | None = None,
    users: DataFrame | None = None,
    categories: DataFrame | None = None,
    built_from: dict | None = None,
) -> RawFiles:
    """Write the given raw tables unchanged, in the input file formats that the jobs expect."""
    with new_version(spark, output, built_from=built_from) as version:
        files = RawFiles.in_folder(version.folder)
        if transactions is not None:
            raw_files.write_csv(transactions, files.transactions)
        if users is not None:
            raw_files.write_csv(users, files.users)
        if categories is not None:
            raw_files.write_categories(categories, files.categories)
    return files


def report_invalid_records(description: str, count: int, strict: bool) -> int:
    """Log and return the invalid record count. In strict mode, raise if it is nonzero."""
    if count and strict:
        raise ValueError(f"the input has {count} {description}")
    log.log(
        logging.WARNING if count else logging.INFO,
        "the input has %d %s",
        count,
        description,
    )
    return count


def prepare_transactions(
    spark: SparkSession, files: RawFiles, output: str, strict: bool = False
) -> DataFrame:
    """Publish every raw transaction with a parsed timestamp, amount and category description.

    Extra columns pass through. Counts of malformed dates and invalid lookup keys are recorded in
    the manifest. With `strict`, either one fails the job and the previous version stays current.
    """
    categories = raw_files.read_categories(spark, files.categories)
    n_bad_keys = report_invalid_records(
        "bad lookup keys", cleaning.count_invalid_codes(categories), strict
    )
    raw = raw_files.read_transactions(spark, files.transactions, files.line_breaks)
    enriched = cleaning.with_category_description(raw, categories)
    cleaned = cleaning.clean_transactions(enriched, files.iso_dates)
    leading_columns = (
        "id",
        "client_id",
        "transaction_time",
        "amount",
        "mcc",
        "mcc_description",
    )
    columns = [name for name in leading_columns if name in cleaned.columns]
    columns += [name for name in raw.columns if name not in (*leading_columns, "date")]
    return _publish_transactions(
        cleaned, columns, output, strict, bad_lookup_keys=n_bad_keys
    )


def import_iso_export(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Publish a transaction export with ISO 8601 dates, adding a UTC timestamp after `date`."""
    raw = raw_files.read_transactions(spark, path)
    columns = list(raw.columns)
    columns.insert(columns.index("date") + 1, "transaction_time")
    cleaned = cleaning.clean_transactions(raw, iso_dates=True)
    return _publish_transactions(cleaned, columns, output, strict)


def observe_malformed_dates(cleaned: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts `malformed` dates, available after an action runs."""
    observation = Observation()
    malformed_count = F.expr(f"count_if({cleaning.HAS_MALFORMED_DATE}) AS malformed")
    return cleaned.observe(observation, malformed_count), observation


def prepare_users(
    spark: SparkSession, files: RawFiles, transactions: DataFrame, output: str
) -> DataFrame:
    """Publish users with at least one transaction, with parsed amounts and imputed incomes."""
    profiles = cleaning.clean_profiles(
        raw_files.read_users(spark, files.users, files.line_breaks)
    )
    active = Cohorts.of(cleaning.active_profiles(profiles, transactions))
    imputed = cleaning.impute_income_and_debt(
        active, "yearly_income", "per_capita_income"
    )
    return publish(imputed.rows.selectExpr(*cleaning.PROFILE_COLUMNS), output)


def _publish_transactions(
    cleaned: DataFrame,
    columns: list[str],
    output: str,
    strict: bool,
    **manifest: object,
) -> DataFrame:
    observed, observation = observe_malformed_dates(cleaned)
    with new_version(cleaned.sparkSession, output, **manifest) as version:
        table = write_parquet(
            observed.select(*(f"`{name}`" for name in columns)), version.folder
        )
        count = report_invalid_records(
            "malformed dates", observation.get["malformed"], strict
        )
        version.manifest["malformed_dates"] = count
    return table
