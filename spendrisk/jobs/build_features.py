"""Stage one: build train and test feature tables, hold-out ids and centroids from raw files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import DEFAULT_SETTINGS, Settings
from spendrisk.jobs.prepare import report_invalid_records, observe_malformed_dates
from spendrisk.operators import activity, cleaning, geo
from spendrisk.operators.features import behavioral_features, client_table
from spendrisk.operators.split import TEST, TRAIN, compute_holdout_size, split_cohorts
from spendrisk.session import resolve_output_folder
from spendrisk.sources import raw_files
from spendrisk.sources.feature_files import read_features, write_features
from spendrisk.sources.filesystem import fingerprint
from spendrisk.sources.holdout import write_holdout_ids
from spendrisk.sources.models import write_centroids
from spendrisk.sources.raw_files import RawFiles
from spendrisk.sources.versions import Version, new_version, write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSetPaths:
    """Output paths for one run of this stage."""

    version: Version

    @property
    def file_format(self) -> str:
        return self.version.manifest["built_from"]["file_format"]

    @property
    def holdout_ids(self) -> str:
        return f"{self.version.folder}/holdout_ids"

    @property
    def centroids(self) -> str:
        return f"{self.version.folder}/centroids"

    def table(self, cohort: str) -> str:
        """Return the path of the `train` or `test` feature table."""
        return f"{self.version.folder}/{cohort}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and union both feature tables, with `cohort` as the second column."""
        train_df, test_df = (
            read_features(spark, self.table(cohort), self.file_format).selectExpr(
                "client_id", f"'{cohort}' AS cohort", "* EXCEPT (client_id)"
            )
            for cohort in (TRAIN, TEST)
        )
        return train_df.unionByName(test_df)


def describe_inputs(
    spark: SparkSession,
    files: RawFiles,
    settings: Settings,
    file_format: str = "parquet",
) -> dict:
    """Return the input fingerprint and settings used to detect whether saved output is stale."""
    return {
        "files": fingerprint(
            spark, (files.transactions, files.users, files.categories)
        ),
        "line_breaks": files.line_breaks,
        "iso_dates": files.iso_dates,
        "seed": settings.seed,
        "test_fraction": settings.test_fraction,
        "geo_clusters": settings.geo_clusters,
        "file_format": file_format,
    }


def build_feature_sets(
    spark: SparkSession,
    files: RawFiles,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    file_format: str = "parquet",
    strict: bool = False,
) -> FeatureSetPaths:
    """Build train and test features in one scan and commit all outputs atomically.

    Incomes are imputed before the split. Months, ranks and clip bounds are then computed per
    cohort, and the geographic clusters are fitted on train users only. Malformed dates and invalid
    lookup keys are counted in the manifest; with `strict` they fail the job.
    """
    raw_df = raw_files.read_transactions(spark, files.transactions, files.line_breaks)
    transactions = cleaning.clean_transactions(raw_df, files.iso_dates)
    profiles = cleaning.clean_profiles(
        raw_files.read_users(spark, files.users, files.line_breaks)
    )
    n_bad_keys = cleaning.count_invalid_codes(
        raw_files.read_categories(spark, files.categories)
    )
    report_invalid_records("bad lookup keys", n_bad_keys, strict)
    built_from = describe_inputs(spark, files, settings, file_format)

    projected_df = transactions.select(
        "client_id", "date", "transaction_time", "cents", "mcc"
    )
    observed_df, observation = observe_malformed_dates(projected_df)
    # Materialize to parse strings once; sampling and aggregation then read only the typed columns
    # they need.
    typed_df = _materialize_transactions(observed_df.drop("date"))
    n_bad_dates = report_invalid_records(
        "malformed dates", observation.get["malformed"], strict
    )
    histories = activity.client_histories(
        typed_df, activity.estimate_client_volume(typed_df)
    )
    clients = client_table(histories, profiles, geo.COORDINATES)

    cohorts = split_cohorts(clients, settings)
    features = behavioral_features(cohorts, geo.COORDINATES).stored_if_small()
    centroids = geo.fit_centroids(features.only(TRAIN).rows, settings)
    features_with_geo = features.transform(geo.with_geo_cluster, centroids)

    n_test = compute_holdout_size(clients.n_rows, settings)
    n_users = {TRAIN: clients.n_rows - n_test, TEST: n_test}
    with new_version(spark, output, built_from=built_from, n_users=n_users) as version:
        version.manifest.update(bad_lookup_keys=n_bad_keys, malformed_dates=n_bad_dates)
        paths = FeatureSetPaths(version)
        for cohort in (TRAIN, TEST):
            write_features(
                features_with_geo.only(cohort).rows, paths.table(cohort), file_format
            )
        write_holdout_ids(features.only(TEST).rows, paths.holdout_ids)
        write_centroids(spark, centroids, paths.centroids)
    log.info("built features for %(train)d train and %(test)d test users", n_users)
    return paths


def _materialize_transactions(transactions: DataFrame) -> DataFrame:
    """Write cleaned transactions to compressed Parquet and read them back.

    Timestamps are split into epoch seconds and microseconds, which compress far better separately.
    """
    encoded_df = transactions.selectExpr(
        "* EXCEPT (transaction_time)",
        "unix_seconds(transaction_time) AS seconds",
        "int(pmod(unix_micros(transaction_time), 1000000)) AS micros",
    )
    path = f"{resolve_output_folder(transactions.sparkSession)}/transactions"
    materialized_df = write_parquet(encoded_df, path, "zstd").selectExpr(
        "* EXCEPT (seconds, micros)",
        "timestamp_micros(seconds * 1000000 + micros) AS transaction_time",
    )
    return activity.downcast_cents_if_safe(materialized_df)
